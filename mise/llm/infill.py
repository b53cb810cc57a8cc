"""Fill-in-the-middle training texts, made by moving bytes.

A text is cut twice, and its middle goes to the end, behind marks, so that a model learns to fill a gap
from what stands around it. The texts of a batch lie end to end in one array of bytes. Every part of a
text moves as a whole, so a difference array that notes where parts begin, summed up, gives each byte its
shift, and one scatter writes all outputs. The way back finds the marks and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = 1
# Bytes of text that are moved at once, unless one text is longer.
CHUNK_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = 3  # bytes of a mark such as <P>
_KIND = np.zeros(256, bool)
_KIND[list(b"PSM")] = True


def _shifts(at: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of ``size`` places, where ``shift[i]`` holds from place ``at[i]`` on; of several
    shifts at one place the last holds."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, at, np.diff(shift, prepend=0))
    return np.cumsum(steps[:-1])


def _marks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand, and the number of the text that holds each; ``ends`` are the texts' ends."""
    at = np.flatnonzero(data == ord("<"))
    at = at[at + 2 < len(data)]
    at = at[_KIND[data[at + 1]] & (data[at + 2] == ord(">"))]
    text = np.searchsorted(ends, at, "right")
    inside = at + _MARK <= ends[text]
    return at[inside], text[inside]


def scatter(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """The outputs for texts that lie end to end in ``data``: their bytes, bounds, and per text its units,
    form (a number), and the characters of its prefix and middle.

    ``bounds`` holds where each text starts and, at last, the end of all. ``draws`` has a row of four
    random numbers per text.
    """
    starts, ends = bounds[:-1], bounds[1:]
    letter = _LETTER[data]
    follows = np.concatenate([[False], letter[:-1]])[: len(data)]
    follows[starts[starts < len(data)]] = False
    begins = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(begins)])
    units = np.flatnonzero(begins & ~(letter & follows))
    first = np.searchsorted(units, starts)
    n = np.searchsorted(units, ends) - first

    turns = draws[:, :2] % (n + 1)[:, None]
    units = np.append(units, 0)
    cuts = [np.where(k < n, units[np.minimum(first + k, len(units) - 1)], ends) for k in (turns.min(axis=1), turns.max(axis=1))]
    marked = np.zeros(len(n), bool)
    marked[_marks(data, ends)[1]] = True
    plain = (starts == ends) | marked | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < SPM_PERCENT, 2, 1))

    a, b = (np.where(plain, ends, cut) for cut in cuts)
    prefix, middle, suffix = a - starts, b - a, ends - b
    out = np.concatenate([[0], np.cumsum(ends - starts + np.where(plain, 0, 3 * _MARK))])
    top = out[:-1]
    to_prefix = top + np.where(form == 0, 0, np.where(form == 1, _MARK, suffix + 2 * _MARK))
    to_suffix = top + np.where(form == 1, prefix + 2 * _MARK, _MARK)
    to_middle = top + prefix + suffix + 3 * _MARK

    parts = np.stack([starts, a, b], axis=1)
    shift = np.stack([to_prefix, to_middle, to_suffix], axis=1) - parts
    output = np.empty(out[-1], np.uint8)
    output[np.arange(len(data)) + _shifts(parts.ravel(), shift.ravel(), len(data))] = data
    for kind, place in zip(b"PSM", (to_prefix, to_suffix, to_middle)):
        at = place[~plain] - _MARK
        output[at], output[at + 1], output[at + 2] = ord("<"), kind, ord(">")
    counts = {"n": n, "form": form, "prefix_chars": chars[a] - chars[starts], "middle_chars": chars[b] - chars[a]}
    return output, out, counts


def gather(data: np.ndarray, bounds: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which ``scatter`` made the outputs in ``data``: their bytes and bounds."""
    starts, ends = bounds[:-1], bounds[1:]
    at, text = _marks(data, ends)
    at = at[~plain[text]].reshape(-1, 3)  # a text that was cut has each mark once
    cut = np.flatnonzero(~plain)
    first = data[at[:, 0] + 1] == ord("P")
    prefix = np.where(first, at[:, 0], at[:, 1]) + _MARK
    suffix = np.where(first, at[:, 1], at[:, 0]) + _MARK
    middle = at[:, 2] + _MARK
    lengths = np.where(first, at[:, 1], at[:, 2]) - prefix, ends[cut] - middle

    out = np.concatenate([[0], np.cumsum(ends - starts - np.where(plain, 0, 3 * _MARK))])
    to = np.repeat(out[:-1, None], 3, axis=1)
    source = np.repeat(starts[:, None], 3, axis=1)
    to[cut, 1] += lengths[0]
    to[cut, 2] += lengths[0] + lengths[1]
    source[cut] = np.stack([prefix, middle, suffix], axis=1)
    return data[np.arange(out[-1]) + _shifts(to.ravel(), (source - to).ravel(), out[-1])], out


def _chunks(batch: pa.RecordBatch, column: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the bytes of their texts and the bounds of each text in them."""
    texts = batch.column(column).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield batch.slice(row, last - row), data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _draws(doc_id: Column, seed: int) -> Column:
    """Four random numbers below 2^32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n (the text's units), form, prefix_chars and middle_chars (NULL
    if plain) and output, the training text.

    A unit is a run of the letters A to Z in either case, or any other character; cuts fall between units.
    Form ``psm`` puts prefix, suffix and middle in this order, ``spm`` the suffix first. One text in ten
    stays plain, and so do empty and NULL texts (as empty text) and those that hold a mark themselves.
    Repeated ids are cut by the same draws; a NULL id counts as an empty one. An empty table stays empty,
    and other columns are not read.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in _chunks(batch, 1, chunk_bytes):
                draws = rows.column(2).flatten().to_numpy().reshape(-1, 4)
                output, out, counts = scatter(data, bounds, draws)
                plain = counts["form"] == 0
                columns = [
                    rows.column(0),
                    pa.array(counts["n"]),
                    pa.array(np.array(FORMS, object)[counts["form"]]),
                    pa.array(counts["prefix_chars"], mask=plain),
                    pa.array(counts["middle_chars"], mask=plain),
                    _strings(output, out),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = F.col(f"`{id_col}`")
    narrow = docs.select(doc_id.alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), _draws(doc_id, seed).alias("draws"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(move, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(infilled: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``infilled`` with one more column: text, rebuilt from the columns output and form alone."""
    names = infilled.columns

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in _chunks(batch, names.index("output"), chunk_bytes):
                plain = np.array([form == PLAIN for form in rows.column(names.index("form")).to_pylist()])
                yield pa.RecordBatch.from_arrays([*rows.columns, _strings(*gather(data, bounds, plain))], [*names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in infilled.schema)
    return infilled.mapInArrow(back, f"{fields}, text string")
