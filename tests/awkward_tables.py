"""Small edge-case versions of the standard tables, with ties, nulls, duplicates, malformed values and hot keys.

All data here is synthetic test data, including the deliberately corrupted documents and feed pages.
"""

import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

STRING = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
VECTOR_FIELDS = {
    "embedding": pa.list_(pa.float32()),
    "token_vectors": pa.list_(pa.list_(pa.float32())),
}
PAGE_RANGE_FIELDS = {"start_page": INT, "end_page": INT}
PIECE_TYPE = pa.struct(
    {
        **dict.fromkeys(("text", "chunk", "title", "section_title"), STRING),
        **PAGE_RANGE_FIELDS,
    }
)
COLUMNS = {
    "paper_entries": {
        "entry_id": STRING,
        "title": STRING,
        "authors": pa.list_(pa.struct({"name": STRING})),
        "summary": STRING,
        "primary_category": STRING,
        "categories": pa.list_(STRING),
        "published": TIME,
        "updated": TIME,
        "pdf_url": STRING,
        "harvested_at": TIME,
    },
    "feed_pages": {
        "page_id": LONG,
        "harvest_id": LONG,
        "start_index": INT,
        "fetched_at": TIME,
        "body": STRING,
    },
    "id_lines": {"line_no": LONG, "line": STRING},
    "fetch_responses": {
        "pdf_url": STRING,
        "attempt": INT,
        "http_status": INT,
        "fault": STRING,
        "body": pa.binary(),
    },
    "cache_files": {"file_path": STRING, "content": pa.binary(), "modified_at": TIME},
    "page_texts": {
        "paper_id": STRING,
        "page_no": INT,
        "page_count": INT,
        "text": STRING,
        "extracted_at": TIME,
    },
    "chunker_pieces": {"paper_id": STRING, "pieces": pa.list_(PIECE_TYPE)},
    "passages": {
        "chunk_id": STRING,
        "paper_id": STRING,
        "chunk_no": INT,
        "section_title": STRING,
        "text": STRING,
        **PAGE_RANGE_FIELDS,
        **VECTOR_FIELDS,
        "stored_at": TIME,
    },
    "eval_topics": {
        "query_id": LONG,
        "text": STRING,
        "category": STRING,
        "published_from": TIME,
        **VECTOR_FIELDS,
    },
    "search_queries": {
        "query_id": LONG,
        "text": STRING,
        **VECTOR_FIELDS,
        "asked_at": TIME,
    },
    "retrieval_hits": {
        "query_id": LONG,
        "retriever": STRING,
        "chunk_id": STRING,
        "score": DOUBLE,
        "logged_at": TIME,
    },
    "judgments": {
        "query_id": LONG,
        "chunk_id": STRING,
        "assessor": STRING,
        "grade": INT,
    },
    "documents": {"doc_id": LONG, "text": STRING},
    "benchmark": {"item_id": LONG, "text": STRING},
}

ENTRY_ID_PREFIX = "http://papers.example/abs/"
WORDS = "the the the of of and Spark joins sorts cats purr".split()
WORDS += "ÉTÉ été straße 森波 𝒩orm x² ½ e\u0301 a_b it's 🙂 NULL 42 ﬁn".split()
SEPARATORS = [" "] * 12 + [
    ". ",
    ".  ",
    "? ",
    "!\n",
    "\n",
    "\n\n",
    ". \n",
    ". . ",
    "\r\n",
    "\u00a0",
    ", ",
    ".",
]
BLANK_STRINGS = ["", " ", "\n", " \t\u00a0\u2003\x1c\x85"]
CATEGORY_CODES = [
    "cs.CL",
    "cs.CL",
    "cs.AI",
    "cs.LG",
    "cs.ai",
    "cs.CLX",
    "unknown",
    None,
]
BASE_IDS = [f"2401.{n:05d}" for n in range(40)] + [
    "nav-sys/7",
    "nav-sys_7",
    "cs/v9",
    "a+b/é 1",
]
BOUNDARY_DATES = [
    datetime(year, month, 1, tzinfo=timezone.utc)
    for year, month in ((2023, 1), (2024, 7), (2025, 1), (2023, 9))
]


def write(output_dir, tables):
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def build(seed=7):
    gen = _TableGenerator(seed)
    papers = [
        f"{base}v{version}"
        for base in BASE_IDS
        for version in [1, *gen.sample([2, 9, 10], gen.randrange(3))]
    ]
    passages = gen.passages([*papers[::2], "9999.1v1"])
    chunk_ids = [row[0] for row in passages] + [
        f"gone.{n}v1::chunk_0000" for n in range(9)
    ]
    topic_ids = range(1, 13)
    query_ids = range(100, 125)
    return {
        "paper_entries": gen.with_repeats(
            [gen.entry(paper, n) for paper in papers for n in range(gen.randint(1, 3))]
        ),
        "feed_pages": gen.feed_pages(papers + [f"2502.{n}v{n + 1}" for n in range(12)]),
        "id_lines": list(enumerate(gen.id_lines(papers))),
        "fetch_responses": [row for paper in papers for row in gen.responses(paper)],
        "cache_files": gen.cache_files(papers),
        "page_texts": gen.with_repeats(gen.page_texts([*papers[::3], "9999.1v1"])),
        "chunker_pieces": gen.with_repeats(
            [(paper, gen.pieces()) for paper in papers[::2]]
        ),
        "passages": passages,
        "eval_topics": [
            (n, gen.question() or "", *gen.filters(), *gen.vectors()) for n in topic_ids
        ],
        "search_queries": [
            (n, gen.question(), *gen.vectors(), gen.time()) for n in query_ids
        ],
        "retrieval_hits": gen.with_repeats(gen.hits([*query_ids[:-2], 999], chunk_ids)),
        "judgments": gen.with_repeats(
            [
                (
                    query_id,
                    gen.choice(chunk_ids),
                    "rater",
                    gen.choice([None, 0, 0, 1, 2, 3]),
                )
                for query_id in [*topic_ids, *query_ids, 999]
                for _ in range(gen.choice([0, 1, 30, 200]))
            ]
        ),
        "documents": list(
            enumerate(
                [
                    None,
                    *BLANK_STRINGS,
                    "𝒩" * 1500,
                    "\n" * 600 + "x",
                    *(gen.text(400) for _ in range(25)),
                ]
                * 2
            )
        ),
        "benchmark": [(n, gen.question()) for n in range(8)],
    }


class _TableGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows):
        """Add duplicates and shuffle. To simulate skew, one row makes up about a third of the result."""
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def time(self):
        return self.choice(BOUNDARY_DATES) + self.choice(
            [timedelta(0), timedelta(microseconds=-1), timedelta(days=40, hours=13)]
        )

    def text(self, max_words):
        if self.random() < 0.15:
            return self.choice(BLANK_STRINGS)
        separators = SEPARATORS if self.random() < 0.9 else " "
        words = "".join(
            self.choice(WORDS) + self.choice(separators)
            for _ in range(self.randint(1, max_words))
        )
        return self.choice(["", "", "\n", ". "]) + words + self.choice(["", "end"])

    def question(self):
        return self.choice(
            [
                None,
                "?!",
                "unheard",
                "the of",
                "OF the the",
                *(self.text(6) for _ in range(7)),
            ]
        )

    def filters(self):
        return self.choice([None, None, *CATEGORY_CODES]), self.maybe(self.time(), 0.6)

    def document(self):
        pages = "\f".join(self.text(90) for _ in range(self.randint(1, 4))).encode()
        return self.choice(
            [pages] * 6
            + [
                b"",
                b"\f",
                b"ok\f\xff",
                b"\xed\xa0\x80",
                b"\xef\xbb\xbfmarked",
                b"x" * 1280,
            ]
        )

    def vectors(self):
        centroid_rng = random.Random(self.randrange(5))
        valid = [centroid_rng.gauss(0, 1) + self.gauss(0, 0.4) for _ in range(64)]
        invalid = [None, [], valid[:32], [0.0] * 64]
        invalid += [
            [bad_value, *valid[1:]]
            for bad_value in (None, *map(float, ("nan", "inf", "-inf")))
        ]
        embedding = self.choice(
            [valid] * 4
            + [[1.0] * 64] * 2
            + [[0.0] * 16 + valid[16:], self.choice(invalid)]
        )
        token_vectors = [
            [float(self.randint(-2, 2)) for _ in range(16)]
            for _ in range(self.randrange(5))
        ]
        return embedding, self.maybe(
            token_vectors + self.choice([[], [], [[0.0] * 16]])
        )

    def entry(self, paper, delivery_no):
        authors = [
            self.maybe({"name": self.choice(["A. One", "Two, Jr.", "", None])})
            for _ in range(self.randrange(4))
        ]
        pdf_id = self.choice([paper] * 8 + [f"{BASE_IDS[0]}v1"] * 3)
        updated = self.time()
        return (
            ENTRY_ID_PREFIX + paper,
            self.maybe(self.choice([self.text(5), ' "Same"\\ title '])),
            self.maybe(authors),
            self.maybe(self.text(40), 0.3),
            self.choice(CATEGORY_CODES),
            self.maybe(self.choices(CATEGORY_CODES, k=self.randrange(5))),
            self.maybe(self.time()),
            updated,
            self.maybe(f"https://docs.example/pdf/{pdf_id}"),
            updated
            + timedelta(
                hours=self.choice([1, 168, 4000]), microseconds=10 * delivery_no
            ),
        )

    def feed_entry(self, papers):
        paper = self.choice(papers)
        valid_times = ["2023-01-01T00:00:00Z", "2022-12-31T19:00:00-05:00"]
        valid_times += [" 2024-07-01T02:00:00.5+02:00\n", "2024-12-31T23:30-01:00"]
        invalid_times = [
            "unknown",
            "",
            "2024-02-30T00:00:00Z",
            "2024-03-01",
            "2024-03-01T10:00:00",
        ]
        edge_case_ids = [
            f" {ENTRY_ID_PREFIX}{paper} ",
            ENTRY_ID_PREFIX + "no-version",
            "http://papers.example/errors#v1",
        ]
        elements = [
            f"<id>{self.choice([ENTRY_ID_PREFIX + paper] * 9 + edge_case_ids)}</id>",
            f"<updated>{self.choice(valid_times * 8 + invalid_times)}</updated>",
            f"<published>{self.choice(valid_times * 4 + invalid_times)}</published>",
            f'<title type="text">\u00a0{self.choice(WORDS)} &amp; &#233;<![CDATA[ <b></feed> ]]></title>',
            f"<summary>{escape(self.text(9).replace(chr(0x1C), ''))}</summary>",
            *(
                f"<author><name>{self.choice(['A. One', ' Two ', ''])}</name></author>"
                for _ in range(self.randrange(3))
            ),
            *(
                f'<category term="{self.choice(CATEGORY_CODES) or ""}"/>'
                for _ in range(self.randrange(5))
            ),
            f'<x:primary_category term="{self.choice(CATEGORY_CODES) or " "}"/>',
            f'<link href="{ENTRY_ID_PREFIX}{paper}"/><link title="pdf" href="pdf/{paper}?a&amp;b"/>'
            '<link title="pdf" href="second"/>',
            "<author/><category/><source><id>other</id><title>other</title></source><!-- <entry> -->",
        ]
        return (
            "<entry>"
            + "".join(element for element in elements if self.random() < 0.95)
            + "</entry>"
        )

    def feed_pages(self, papers):
        def make_page():
            total = self.choice(["14", "14", " 30 ", "9", "0", "many", "2.5", "-4"])
            entries = "".join(
                self.choice([self.feed_entry(papers)] * 9 + ["<entry/>"])
                for _ in range(self.choice([0, 1, 5, 7]))
            )
            content = f"<x:totalResults>{total}</x:totalResults>{entries}"
            return f'<?xml version="1.0"?>\n<feed xmlns:x="urn:x">{content}</feed>\n'

        bodies = [make_page() for _ in range(40)]
        bodies += bodies[:3]
        bodies += [
            None,
            "",
            "<html><entry/></html>",
            "<feeds/>",
            "<feed/>",
            "<!-- a --><feed></feed><!-- b -->",
        ]
        bodies += [make_page()[:-9], make_page() + "junk", make_page() + "<feed/>"]
        bodies += [make_page().replace("</feed>\n", "&nbsp;</feed>"), " " + make_page()]
        harvest_ids = [self.choice([0, self.randrange(16)]) for _ in bodies]
        rows = [
            (n, harvest_ids[n], 5 * self.randrange(4), self.time(), body)
            for n, body in enumerate(bodies)
        ]
        return rows + [
            (900, 900, 0, self.time(), None),
            (901, 901, 0, self.time(), "<feed/>"),
        ]

    def id_lines(self, papers):
        edge_cases = [
            *BLANK_STRINGS[:2],
            "\t\u00a0",
            "# notes",
            "2401.00001v7",
            "2401.00001V1",
            ENTRY_ID_PREFIX + papers[0],
        ]
        lines = (
            self.sample(papers, 30)
            + self.sample(BASE_IDS, 25)
            + edge_cases
            + [BASE_IDS[3]] * 30
        )
        return [
            self.choice(["", " ", "\u00a0"]) + line + self.choice(["", "\t", "\u3000"])
            for line in lines
        ]

    def responses(self, paper):
        failures = [
            (404, None, b"gone"),
            (200, "reset", b"cut"),
            (None, "timeout", None),
        ]
        failures += [(200, None, None), (None, None, b"?")]
        url = f"https://docs.example/pdf/{paper}"
        return [
            (
                url,
                attempt,
                *self.choice([(200, None, self.document()), self.choice(failures)]),
            )
            for attempt in range(1, 5)
            if self.random() < 0.8
        ]

    def cache_files(self, papers):
        stems = sorted(
            {paper.replace("/", "_") for paper in papers if paper.isascii()}
        ) + ["a_b_1v1", "orphan"]
        paths = [
            f"{subdir}/{stem}.{ext}"
            for stem in stems
            for subdir, ext in (("pdfs", "pdf"), ("texts", "txt"))
        ]
        required = ["pdfs/nav-sys_7v1.pdf", "texts/nav-sys_7v1.txt"]
        required += [
            "pdfs/x.pdf.tmp",
            "pdfs/x.txt",
            "old/pdfs/x.pdf",
            "pdfs/a b+%20.pdf",
        ]
        return [
            (path, self.document(), self.time())
            for path in sorted({*self.sample(paths, len(paths) // 2), *required})
        ]

    def page_texts(self, papers):
        rows = []
        for paper, n_pages in zip(
            papers, [90, 30] + self.choices(range(1, 6), k=len(papers))
        ):
            for page_no in range(1, n_pages + self.choice([1, 1, 2])):
                for run in range(self.choice([0] + [1] * 8 + [2] * 3)):
                    reported_pages = n_pages + (self.random() < 0.03)
                    rows.append(
                        (
                            paper,
                            page_no,
                            reported_pages,
                            self.maybe(self.text(150)),
                            BOUNDARY_DATES[0] - timedelta(hours=run),
                        )
                    )
        return rows

    def pieces(self):
        def make_piece():
            text_fields = (self.choice([None, "", " ", self.text(4)]) for _ in range(4))
            return self.maybe((*text_fields, self.maybe(1), self.maybe(2)))

        return self.maybe([make_piece() for _ in range(self.randrange(6))])

    def passages(self, papers):
        return [
            (
                f"{paper}::chunk_{chunk_no:04d}",
                paper,
                chunk_no,
                None,
                self.choice(
                    [
                        "the same Spark passage",
                        self.text(30),
                        self.text(self.choice([30, 700])),
                    ]
                ),
                self.maybe(self.randint(1, 3)),
                self.maybe(2),
                *self.vectors(),
                self.time(),
            )
            for paper, n_chunks in zip(
                papers, [60] + self.choices(range(1, 6), k=len(papers))
            )
            for chunk_no in self.sample([*range(n_chunks + 1), 12345], n_chunks)
        ]

    def hits(self, query_ids, chunk_ids):
        rows = []
        for query_id in query_ids:
            for retriever in ("lexical", "dense"):
                scores = self.choice(
                    [
                        [2.0],
                        [None, -1.0, -0.0, 0.0, 3.5],
                        [self.gauss(0, 9) for _ in range(99)],
                    ]
                )
                n_hits = 500 if query_id == query_ids[0] else self.choice([0, 1, 4, 80])
                rows += [
                    (
                        query_id,
                        retriever,
                        self.choice(chunk_ids),
                        self.choice(scores),
                        self.time(),
                    )
                    for _ in range(n_hits)
                ]
        return rows
