"""Fill-in-the-middle samples: the middle of a text moves to its end, behind what surrounds it.

A text is cut at two line ends into prefix, middle and suffix. A marker goes in front of each part, still
in reading order, and then two neighbouring blocks change places within the buffer: each is reversed,
and then both together. The same rotation, applied again, restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
SAMPLE_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def swap_blocks(buffer: bytearray, start: int, middle: int, stop: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:stop`` in place by three reversals."""
    for a, b in ((start, middle), (middle, stop), (start, stop)):
        buffer[a:b] = buffer[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; a last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def characters(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def move_middle(text: bytes, cuts: tuple[int, int], form: str, markers: tuple[bytes, ...]) -> bytes:
    """``text`` in the order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    prefix, suffix, middle = markers
    buffer = bytearray(text)
    for at, marker in ((cuts[1], suffix), (cuts[0], middle), (0, prefix)):
        buffer[at:at] = marker
    to_middle = cuts[0] + len(prefix)
    to_suffix = cuts[1] + len(prefix) + len(middle)
    swap_blocks(buffer, 0 if form == "spm" else to_middle, to_suffix, len(buffer))
    return bytes(buffer)


def move_back(output: bytes, form: str, markers: tuple[bytes, ...]) -> bytes:
    """The text that ``move_middle`` was given."""
    if form == "plain":
        return output
    prefix, suffix, middle = markers
    buffer = bytearray(output)
    start = 0 if form == "spm" else buffer.index(suffix)
    swap_blocks(buffer, start, buffer.index(prefix if form == "spm" else middle), len(buffer))
    for marker in (suffix, middle, prefix):
        at = buffer.index(marker)
        del buffer[at : at + len(marker)]
    return bytes(buffer)


def _checked(markers: tuple[str, str, str]) -> tuple[bytes, ...]:
    """The markers as bytes, if no mix of them and of text without markers can be read in two ways."""
    if not all(markers) or any(m[0] in other[1:] for m in markers for other in markers):
        raise ValueError("no marker may be empty or hold the first letter of one further on")
    if any(a != b and markers[a].startswith(markers[b]) for a in range(3) for b in range(3)):
        raise ValueError("no marker may start with another one")
    return tuple(m.encode() for m in markers)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """A training sample of every document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the lines. A hash of ``seed`` and ``doc_id`` picks both cuts among the line ends and the
    text's start, and decides whether a text takes part (``percent``) and whether its suffix comes first
    (``spm_percent``), so reruns agree. Texts that don't take part are ``plain``: null and empty ones (both
    give an empty output) and those that contain a marker. Other columns are left out; repeated rows
    give repeated samples, and rows without an id share one draw.
    """
    signs = _checked(markers)

    def sample(doc_id: int | None, text: bytes) -> tuple:
        draw = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        first, second, part, order = (int.from_bytes(draw[i : i + 4], "big") for i in (0, 4, 8, 12))
        ends = line_ends(text)
        if not text or part % 100 >= percent or any(sign in text for sign in signs):
            return len(ends), "plain", None, None, text
        lines = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
        a, b = (int(ends[k - 1]) if k else 0 for k in lines)
        form = "spm" if order % 100 < spm_percent else "psm"
        return len(ends), form, characters(text[:a]), characters(text[a:b]), move_middle(text, (a, b), form, signs)

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                made = [sample(i, t or b"") for i, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())]
                n, form, prefix, middle, output = zip(*made)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(samples, SAMPLE_SCHEMA)


def restore_texts(samples: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``samples`` with a last column ``restored``: the text rebuilt from ``output`` and ``form`` alone."""
    signs = _checked(markers)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                outputs = part.column("output").cast(pa.binary()).to_pylist()
                texts = [move_back(output, form, signs) for output, form in zip(outputs, part.column("form").to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).view(pa.string())], names=[*part.schema.names, "restored"])

    return samples.mapInArrow(restore, f"{SAMPLE_SCHEMA}, restored string")


def document_fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """Samples of the table ``documents`` as digests of the output and of the text restored from it."""
    restored = restore_texts(fill_in_middle(spark.read.parquet(f"{base}/documents.parquet")))
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
