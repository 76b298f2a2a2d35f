"""The word definition and small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE}]+"


def ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text with A-Z lower-cased; other letters keep their case.

    ``bytes.split`` and ``bytes.lower`` know ASCII only, which is exactly ``WORD``.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []


def unit_hash(key: Column) -> Column:
    """crc32 of a key written as text: a split that any other system can repeat."""
    return F.crc32(key.cast("string"))


def fit_on_sample(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes | None:
    """Run ``fit`` over a bounded sample in one task and fetch the fitted model.

    Only for samples whose size the caller bounds; None when the sample is empty. The
    task is retried like any other if its executor is lost.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            yield pd.DataFrame({"model": [fit(pd.concat(parts, ignore_index=True))]})

    found = sample.repartition(1).mapInPandas(run, "model binary").collect()
    return bytes(found[0]["model"]) if found else None
