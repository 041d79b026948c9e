"""DOM node features for the main-text extraction model, vectorized over all nodes of a forest."""

import numpy as np

from paperloom.llm.dom import CONTENT_CUE, CUE_KEYWORDS, TAG_TO_GROUP, TEXT_KIND, Forest

# Sentinel distance used when a node has no matching ancestor.
_MAX_DISTANCE = 99


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    stats = _NodeStats(forest)
    groups = (
        stats.tags(),
        stats.cue_distances(),
        stats.subtree(),
        stats.ancestors(),
        stats.siblings(),
        stats.place(),
    )
    return np.array(
        [feature for group in groups for feature in group], np.float32
    ).T.copy()


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _NodeStats:
    """Per-node statistics shared by several features.

    All counts except ``own_chars`` and ``paragraph_chars`` are aggregated over the node's subtree.
    """

    def __init__(self, forest: Forest):
        self.forest = forest
        self.parent = forest.parent
        self.depth = forest.depth
        self.number = np.arange(len(forest.parent))
        self.root = forest.nearest(forest.depth == 0)
        self.is_text = forest.kind == TEXT_KIND
        self.is_furniture = forest.cues & ~CONTENT_CUE != 0
        self.own_chars = np.fromiter(map(len, forest.texts), np.int64)
        self.chars, self.runs = forest.subtree_sums(
            self.own_chars
        ), forest.subtree_sums(self.is_text)
        self.headlines = forest.subtree_sums(self.is_a("h1"))
        self.controls = forest.subtree_sums(forest.controls)
        self.articles = forest.subtree_sums(self.is_a("article") | self.is_a("main"))
        self.link_share = _safe_divide(
            forest.subtree_sums(forest.link_chars), self.chars
        )
        self.page_share = _safe_divide(self.chars, self.chars[self.root])
        self.paragraph_chars = np.bincount(
            self.parent, self.chars * (self.is_a("p") | self.is_text), len(self.parent)
        )
        # A text node that holds all of its parent's text uses the parent's tag and context.
        self.element = np.where(
            self.is_text & (self.runs[self.parent] == 1), self.parent, self.number
        )
        self.above = self.parent[self.element]

    def is_a(self, tag: str) -> np.ndarray:
        return self.forest.kind == TAG_TO_GROUP[tag]

    def tags(self) -> list[np.ndarray]:
        return [
            self.is_text,
            *(self.forest.kind[self.element] == kind for kind in range(TEXT_KIND)),
        ]

    def cue_distances(self) -> list[np.ndarray]:
        """Return distances to the nearest ancestor with each cue, and whether boilerplate or content is closer."""

        def distance_to(mask: np.ndarray) -> np.ndarray:
            ancestor = self.forest.nearest(mask)
            return np.where(
                mask[ancestor], self.depth - self.depth[ancestor], _MAX_DISTANCE
            )

        to_cues = [
            distance_to(self.forest.cues >> bit & 1 == 1)
            for bit in range(len(CUE_KEYWORDS))
        ]
        to_boilerplate = distance_to(self.is_furniture)
        to_article = distance_to(self.is_a("article"))
        distance_diffs = [to_boilerplate - to_cues[0], to_boilerplate - to_article]
        to_tags = [
            distance_to(self.is_a(tag))
            for tag in ("main", "nav", "li", "td", "blockquote")
        ]
        return [
            *to_cues,
            to_boilerplate,
            to_article,
            *distance_diffs,
            distance_to(self.headlines > 0),
            *to_tags,
        ]

    def subtree(self) -> list[np.ndarray]:
        """Return subtree sizes and the densities of text, links, punctuation, paragraphs and copyright lines."""
        texts = self.forest.texts
        chars = self.chars
        subtree_sums = self.forest.subtree_sums
        n_punct = subtree_sums(
            np.fromiter((text.count(".") + text.count(",") for text in texts), np.int64)
        )
        copyright_chars = subtree_sums(
            self.own_chars * [text.startswith("©") for text in texts]
        )
        sizes = [
            chars,
            self.runs,
            _safe_divide(chars, self.forest.end - self.number),
            _safe_divide(chars, self.runs),
        ]
        contents = [
            self.link_share,
            self.page_share,
            self.controls,
            _safe_divide(n_punct, chars),
            self.headlines,
            self.articles,
        ]
        return [
            *sizes,
            *contents,
            _safe_divide(self.paragraph_chars, chars),
            _safe_divide(copyright_chars, chars),
        ]

    def ancestors(self) -> list[np.ndarray]:
        """Return features of the parent, the grandparent, and the nearest boilerplate and headline containers."""
        nearest = self.forest.nearest
        depth = self.depth
        paragraph_chars = self.paragraph_chars
        ratios = [
            _safe_divide(paragraph_chars, total)[self.above]
            for total in (self.chars, self.chars[self.root])
        ]
        features = [depth, *ratios, self.articles[self.root]]
        for ancestor in (
            self.above,
            self.parent[self.above],
            nearest(self.is_furniture),
        ):
            metrics = (
                self.page_share,
                self.link_share,
                self.headlines,
                self.controls,
                self.articles,
            )
            features += [metric[ancestor] for metric in metrics]
        h1_container = nearest(self.headlines > 0)
        article = nearest(self.is_a("article"))
        features += [
            self.page_share[h1_container],
            depth[h1_container],
            self.headlines[self.root],
            self.headlines[article],
        ]

        # Path to the element with the most direct paragraph text: steps up to the lowest common ancestor, then down.
        roots = np.flatnonzero(depth == 0)
        page_idx = np.cumsum(depth == 0) - 1
        has_most_text = (
            paragraph_chars == np.maximum.reduceat(paragraph_chars, roots)[page_idx]
        )
        lca_depth = depth[nearest(self.forest.subtree_sums(has_most_text) > 0)]
        return [
            *features,
            depth - lca_depth,
            np.maximum.reduceat(depth * has_most_text, roots)[page_idx] - lca_depth,
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return sibling counts (total and with the same tag and names) and features of the adjacent siblings."""
        parent = self.parent
        _, group, group_sizes = np.unique(
            parent << 32 | self.forest.style, return_inverse=True, return_counts=True
        )
        n_similar = group_sizes[group]
        features = [
            np.bincount(parent, minlength=len(parent))[parent],
            n_similar,
            _safe_divide(self.chars, self.chars[parent]),
        ]
        order = np.argsort(parent, kind="stable")
        adjacent = (parent[order[1:]] == parent[order[:-1]]) & (
            self.depth[order[:-1]] > 0
        )
        prev_sibling = order[:-1][adjacent]
        next_sibling = order[1:][adjacent]
        for node, neighbour in (
            (next_sibling, prev_sibling),
            (prev_sibling, next_sibling),
        ):
            for metric in (self.chars, self.link_share, self.is_a("p")):
                features.append(np.full(len(parent), -1.0))
                features[-1][node] = metric[neighbour]
        return [*(feature[self.element] for feature in features), n_similar[self.above]]

    def place(self) -> list[np.ndarray]:
        """Return the fraction of page text and the number of headlines and paragraphs preceding each node."""

        def prefix_sum(values: np.ndarray) -> np.ndarray:
            cumulative = np.cumsum(values) - values
            return cumulative - cumulative[self.root]

        return [
            _safe_divide(prefix_sum(self.own_chars), self.chars[self.root]),
            prefix_sum(self.is_a("h1")),
            prefix_sum(self.is_a("p")),
        ]
