"""Tokens per section of a document, counted from one encoding of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tokens import encoded_runs
from mercato.llm.words import text_bytes
from mercato.session import ship_package

_COUNTS = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                     ("n_tokens", pa.int64())])


def attributed(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """The section of each token: the one that holds its middle character, the left one of two.

    ``sections`` are the positions at which sections begin, from 0 on. An
    empty section holds no character.
    """
    return np.searchsorted(sections, (starts + np.maximum(ends, starts + 1) - 1) // 2, side="right") - 1


def _count(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            data, offsets = text_bytes(batch.column(1))
            for first, last, tokens in encoded_runs(batch.column(1), tokenizer_path, spans=True):
                part, texts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                characters = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                # A section begins with each text and after each line end; positions run through all texts.
                begins = np.concatenate([texts[:-1], np.flatnonzero(part == 10) + 1])
                text = np.concatenate([np.arange(last - first), np.searchsorted(texts, begins[last - first:] - 1, side="right") - 1])
                order = np.lexsort((begins, text))
                begins, text = characters[begins[order]], text[order]
                text_starts = characters[texts]
                # Texts are told apart by an added character each, so that an empty one has a place of its own.
                shift = np.repeat(text_starts[:-1] + np.arange(last - first), np.diff(tokens.bounds))
                section = attributed(tokens.starts + shift, tokens.ends + shift, begins + text)
                counts = np.bincount(section, minlength=len(begins))
                ends = np.append(begins[1:], text_starts[-1])
                number = np.arange(len(text)) - np.searchsorted(text, text)
                own = text_starts[text]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + first)), pa.array(number.astype(np.int32)), pa.array(begins - own),
                     pa.array(ends - own), pa.array(counts)], schema=_COUNTS)

    return run


def section_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document: ``doc_id, section, start, end, n_tokens``.

    Whole texts are encoded once, so the counts add up to the document's own
    token count, unlike those of lines encoded alone. A line includes its line
    end. A token across a border belongs to the line that holds its middle
    character, the earlier one if the border is in the middle. Positions are
    in characters. A null or empty text has one line without tokens. Every row
    is counted for itself, also if it repeats another; other columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(_count(tokenizer_path), "doc_id long, section int, start long, end long, n_tokens long")
