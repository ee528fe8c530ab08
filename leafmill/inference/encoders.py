"""Embedding passages with a neural text model."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from leafmill.functions.embedding import Embedder
from leafmill.functions.matrices import normalize_rows
from leafmill.inference.batches import BatchModel, with_outcomes
from leafmill.sources.folders import read_bytes
from leafmill.sources.locations import Location

_VECTOR_TYPE = "array<float>"
_WINDOW_BATCH_SIZE = 32


def embed_passages(
    passages: DataFrame, model: BatchModel, cache_dir: Location
) -> DataFrame:
    """Replace each passage's ``text`` with its ``embedding``, or with an ``error`` if inference fails.

    Duplicate texts, such as a footer on every page, are embedded once, and results are cached across calls.
    """
    embedded = with_outcomes(
        passages, "text", model, _VECTOR_TYPE, cache_dir, spread_by=["search_id"]
    )
    return embedded.withColumnRenamed("result", "embedding")


def as_embedder(model: BatchModel) -> Embedder:
    """Wrap the model as an index embedder. Failed texts get a null vector and are retried by the next full sync."""
    return lambda text: model.outcome(text, _VECTOR_TYPE)["result"]


def onnx_encoder(
    name: str, model_path: str, tokenizer_path: str, window: int = 512, **model_kwargs
) -> BatchModel:
    """Build a sentence encoder from an ONNX model that outputs token embeddings and its ``tokenizer.json``.

    Every executor must be able to read both files and have ``onnxruntime`` and ``tokenizers`` installed.
    ``model_kwargs`` are passed through to :class:`BatchModel`.
    """
    return BatchModel(
        name, partial(_OnnxEncoder, model_path, tokenizer_path, window), **model_kwargs
    )


class _OnnxEncoder:
    """Mean-pools the token embeddings of each text. Texts longer than the context window are split into windows."""

    def __init__(self, model_path: str, tokenizer_path: str, window: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(read_bytes(model_path), options)
        self.tokenizer = Tokenizer.from_buffer(read_bytes(tokenizer_path))
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.room = window - self.tokenizer.num_special_tokens_to_add(is_pair=False)

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (ids, row) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[0]))
        token_ids, row_indices = zip(*windows)
        batch_starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        sums = np.concatenate(
            [
                self._sums(token_ids[start : start + _WINDOW_BATCH_SIZE])
                for start in batch_starts
            ]
        )
        totals = np.zeros((len(texts), sums.shape[1]), np.float32)
        np.add.at(totals, list(row_indices), sums)
        return normalize_rows(totals)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self.room)
        encoding = self.tokenizer.post_process(encoding)
        return [part.ids for part in (encoding, *encoding.overflowing)]

    def _sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1)
