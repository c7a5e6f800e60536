"""Headline sentiment scoring with a pretrained language model exported to ONNX."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from duebook.news.lexicon import title_score


@dataclass(frozen=True)
class PretrainedScorer:
    """Scorer that adds a ``score`` of the model's POS probability minus its NEG probability.

    ``model`` is the path to a sequence classifier whose first output holds the logits of ``labels``, and
    ``tokenizer`` is the path to its tokenizer.json. Spark distributes both files to the executors, which
    need onnxruntime and tokenizers installed. Titles longer than ``max_tokens`` are split into
    consecutive windows, whose scores are averaged, weighted by token count.
    """

    model: str
    tokenizer: str
    labels: Sequence[str] = ("NEG", "NEU", "POS")
    max_tokens: int = 128
    windows_per_call: int = 64

    def __call__(self, df: DataFrame) -> DataFrame:
        for path in (self.model, self.tokenizer):
            df.sparkSession.sparkContext.addFile(path)
        scored_df = df.withColumn("_polarity", self._polarity_function()("title"))
        return scored_df.selectExpr(*df.columns, f"{title_score('_polarity')} AS score")

    def _polarity_function(self):
        # The UDF closure captures only plain values, so executors do not need this package installed.
        model_file, tokenizer_file = (
            PurePosixPath(path).name for path in (self.model, self.tokenizer)
        )
        signs = np.array(
            [{"POS": 1.0, "NEG": -1.0}.get(label, 0.0) for label in self.labels]
        )
        max_tokens = self.max_tokens
        batch_size = self.windows_per_call

        @pandas_udf("double")
        def polarity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import onnxruntime
            from tokenizers import Tokenizer

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(SparkFiles.get(model_file), options)
            tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
            tokenizer.no_padding()
            tokenizer.no_truncation()
            max_content_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)

            def split_into_windows(encoding) -> list[list[int]]:
                encoding.truncate(max_content_tokens)
                first_window = tokenizer.post_process(encoding)
                return [
                    window.ids
                    for window in (first_window, *first_window.overflowing)
                    if window.ids
                ]

            def predict_polarity(ids: np.ndarray) -> np.ndarray:
                inputs = {
                    "input_ids": ids,
                    "attention_mask": np.ones_like(ids),
                    "token_type_ids": np.zeros_like(ids),
                }
                logits = session.run(
                    None,
                    {spec.name: inputs[spec.name] for spec in session.get_inputs()},
                )[0]
                exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
                return exp_logits @ signs / exp_logits.sum(axis=1)

            for titles in batches:
                # Batch windows of equal length to avoid padding.
                windows_by_length: dict[int, list[tuple[int, list[int]]]] = {}
                encodings = tokenizer.encode_batch(
                    list(titles.fillna("")), add_special_tokens=False
                )
                for row_index, encoding in enumerate(encodings):
                    for ids in split_into_windows(encoding):
                        windows_by_length.setdefault(len(ids), []).append(
                            (row_index, ids)
                        )
                weighted_sums = np.zeros(len(titles))
                token_counts = np.zeros(len(titles))
                for length, windows in windows_by_length.items():
                    for start in range(0, len(windows), batch_size):
                        row_indices, ids = zip(*windows[start : start + batch_size])
                        np.add.at(
                            weighted_sums,
                            list(row_indices),
                            length * predict_polarity(np.array(ids, dtype=np.int64)),
                        )
                        np.add.at(token_counts, list(row_indices), length)
                yield pd.Series(weighted_sums / np.maximum(token_counts, 1))

        return polarity
