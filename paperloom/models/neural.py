"""Pretrained transformer models, run with ONNX Runtime.

A model is a folder containing ``model.onnx`` and ``tokenizer.json``, as written by standard exporters. The
files are broadcast and lazily loaded once per task. Texts that exceed the model's maximum
sequence length are split into windows rather than truncated.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import SparkSession

from paperloom.functions.matrices import iter_slices
from paperloom.sources.storage import read_file

_MAX_FILE_BYTES = 1 << 30


class _OnnxModel:
    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        max_tokens: int = 256,
        batch_size: int = 64,
    ):
        files = [
            read_file(spark, f"{model_dir}/{name}", _MAX_FILE_BYTES)
            for name in ("tokenizer.json", "model.onnx")
        ]
        self._files = spark.sparkContext.broadcast(files)
        self.max_tokens = max_tokens
        self.batch_size = batch_size
        self._tokenizer = self._session = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_tokenizer": None, "_session": None}

    def _load(self) -> None:
        if self._session is not None:
            return
        import onnxruntime
        from tokenizers import Tokenizer

        # Spark already runs one task per core, and sets OMP_NUM_THREADS to the number of cores a task may use.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        tokenizer_bytes, model_bytes = self._files.value
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        providers = [
            name
            for name in onnxruntime.get_available_providers()
            if name.startswith(("CUDA", "CPU"))
        ]
        self._session = onnxruntime.InferenceSession(model_bytes, options, providers)

    def _windows(self, text: str, window_size: int) -> list:
        """Split the text into consecutive windows of at most ``window_size`` tokens, without special tokens."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(window_size)
        return [encoding, *encoding.overflowing]

    def _run(
        self, inputs: list[tuple[list[int], list[int]]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and first model output of each (token ids, type ids) input, batching by length."""
        input_names = {model_input.name for model_input in self._session.get_inputs()}
        lengths = np.array([len(ids) for ids, _ in inputs], np.int64)
        length_order = np.argsort(lengths, kind="stable")
        for batch_slice in iter_slices(len(inputs), self.batch_size):
            indices = length_order[batch_slice]
            ids, type_ids, mask = np.zeros(
                (3, len(indices), max(lengths[indices[-1]], 1)), np.int64
            )
            for row, input_idx in enumerate(indices):
                seq_len = lengths[input_idx]
                ids[row, :seq_len], type_ids[row, :seq_len] = inputs[input_idx]
                mask[row, :seq_len] = 1
            feed = {
                "input_ids": ids,
                "token_type_ids": type_ids,
                "attention_mask": mask,
            }
            yield from zip(
                indices,
                self._session.run(None, {name: feed[name] for name in input_names})[0],
            )


class OnnxEncoder(_OnnxModel):
    """A sentence embedding model whose first output is one vector per token."""

    def encode_tokens(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return a matrix for each text, with one row per token."""
        self._load()
        token_budget = self.max_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )
        windows = [
            [
                self._tokenizer.post_process(window)
                for window in self._windows(text, token_budget)
            ]
            for text in texts
        ]
        inputs = [
            (window.ids, window.type_ids)
            for text_windows in windows
            for window in text_windows
        ]
        outputs = dict(self._run(inputs))
        ordered_outputs = (
            outputs[input_idx][: len(ids)] for input_idx, (ids, _) in enumerate(inputs)
        )
        return [
            np.concatenate([next(ordered_outputs) for _ in text_windows])
            for text_windows in windows
        ]

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        batch_slices = iter_slices(len(texts), 8 * self.batch_size)
        return np.concatenate(
            [
                self.pool(self.encode_tokens(texts[batch_slice]))
                for batch_slice in batch_slices
            ]
        )

    @staticmethod
    def pool(token_vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Mean-pool each text's token vectors. A text with no tokens gets a zero vector."""
        return np.stack(
            [vectors.sum(axis=0) / max(len(vectors), 1) for vectors in token_vectors]
        )


class OnnxCrossEncoder(_OnnxModel):
    """A cross-encoder that outputs one relevance logit per question-passage pair.

    Use it with ``TextPairModel``. A pair that spans several windows gets the maximum window score.
    """

    def __call__(self, questions: Sequence[str], passages: Sequence[str]) -> np.ndarray:
        self._load()
        token_budget = self.max_tokens - self._tokenizer.num_special_tokens_to_add(True)
        question_windows = {
            text: self._windows(text, token_budget // 4) for text in set(questions)
        }
        passage_windows = {
            text: self._windows(text, token_budget - token_budget // 4)
            for text in set(passages)
        }
        pair_indices, inputs = [], []
        for pair_idx, (question, passage) in enumerate(zip(questions, passages)):
            for question_window in question_windows[question]:
                for passage_window in passage_windows[passage]:
                    encoding = self._tokenizer.post_process(
                        question_window, passage_window
                    )
                    pair_indices.append(pair_idx)
                    inputs.append((encoding.ids, encoding.type_ids))
        scores = np.full(len(questions), -np.inf)
        for input_idx, logits in self._run(inputs):
            scores[pair_indices[input_idx]] = max(
                scores[pair_indices[input_idx]], logits.flat[-1]
            )
        return scores
