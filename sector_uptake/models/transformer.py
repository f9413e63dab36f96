"""Scoring texts with a fine-tuned transformer that was exported to ONNX."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from sector_uptake.session import register_pickle_by_value

Scorer = Callable[[list[str]], np.ndarray]
MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
WINDOW_TOKENS = 512
WINDOWS_PER_CALL = 32


def score_texts(
    texts: DataFrame, load_scorer: Callable[[], Scorer], num_classes: int
) -> DataFrame:
    """Score the ``text`` column and return ``nwo`` and ``logits``. Each task loads the model once."""

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = None
        for batch in batches:
            scorer = scorer or load_scorer()
            logits = np.asarray(scorer(batch["text"].tolist()), dtype=float)
            if logits.shape != (len(batch), num_classes):
                raise ValueError(
                    f"The model must give {num_classes} scores per text, not shape {logits.shape}"
                )
            yield pd.DataFrame({"nwo": batch["nwo"], "logits": list(logits)})

    register_pickle_by_value()
    return texts.select("nwo", "text").mapInPandas(
        score_batches, "nwo string, logits array<double>"
    )


def distribute_model(
    spark: SparkSession, model_dir: str, window_tokens: int = WINDOW_TOKENS
) -> Callable[[], Scorer]:
    """Distribute the folder with ``model.onnx`` and ``tokenizer.json`` to the executors and return a scorer loader."""
    folder = str(model_dir).rstrip("/")
    spark.sparkContext.addFile(folder, recursive=True)
    folder_name = folder.rpartition("/")[2]
    return lambda: OnnxScorer(Path(SparkFiles.get(folder_name)), window_tokens)


class OnnxScorer:
    """A sequence classifier that takes ``input_ids`` and ``attention_mask`` and returns logits.

    To avoid truncation, a text longer than the model's context window is split into windows, and
    their logits are averaged, weighted by token count.
    """

    def __init__(self, model_dir: Path, window_tokens: int = WINDOW_TOKENS) -> None:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "Transformer scoring needs onnxruntime and tokenizers on the executors"
            ) from error

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_dir / MODEL_FILE, options)
        self._tokenizer = Tokenizer.from_file(str(model_dir / TOKENIZER_FILE))
        self._pad_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_idx, ids)
            for text_idx, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimise padding.
        windows.sort(key=lambda window: len(window[1]))
        text_indices, tokens = zip(*windows)
        logits = np.concatenate(
            [
                self._run(tokens[start : start + WINDOWS_PER_CALL])
                for start in range(0, len(tokens), WINDOWS_PER_CALL)
            ]
        )
        weights = np.array([max(len(ids), 1) for ids in tokens])
        weighted_sums = np.zeros((len(texts), logits.shape[1]))
        np.add.at(weighted_sums, list(text_indices), logits * weights[:, None])
        return weighted_sums / np.bincount(text_indices, weights)[:, None]

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._text_tokens)
        first_window = self._tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _run(self, windows: tuple[list[int], ...]) -> np.ndarray:
        ids = np.full(
            (len(windows), max(1, *map(len, windows))), self._pad_id, dtype=np.int64
        )
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)] = window
            mask[row, : max(len(window), 1)] = 1
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
