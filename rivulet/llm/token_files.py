"""Token ids in binary files that give any token without decoding its neighbours.

An id is cut into chunks of eight bits, the lowest first. Level 0 of a file
holds the first chunk of every id, level 1 the second chunk of those ids that have
one, and so on. A bitmap beside each level says which ids continue, and a
rank directory counts them before every block of 512, so the place of an id's next chunk
is a look-up and a count within one block. Frequent ids are small in most
vocabularies and take nine bits instead of 32.

File layout, all numbers little-endian: ``RVTOKEN1``; documents and levels as uint64;
for each document its id (int64), whether it has one (uint8) and its first token (uint64),
the last followed by the number of tokens; then per level the number of chunks (uint64), the
chunks, the bitmap and the rank directory (uint64 per block).
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import full_path, limit_batches, own_folder, saved
from rivulet.sources.tables import read_table

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
MAGIC = b"RVTOKEN1"
CHUNK_BITS, BLOCK = 8, 512
#: A file is closed once it holds this many tokens, and documents are read back about as many at a time.
FILE_TOKENS, READ_TOKENS = 8 << 20, 1 << 20
#: Words whose ids a worker remembers, and new ones that it encodes in one text.
KNOWN_WORDS, JOINED_WORDS = 500_000, 512

_tokenizers: dict[int, tuple] = {}


def _level(values: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """One level's sections for ``values``, and what is left of the ids that continue."""
    rest = values >> CHUNK_BITS
    more = rest > 0
    counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
    before = np.cumsum(counts, dtype="<u8") - counts
    chunks = (values & ((1 << CHUNK_BITS) - 1)).astype(np.uint8)
    sections = [np.uint64(len(values)).tobytes(), chunks.tobytes(), np.packbits(more, bitorder="little").tobytes(), before.astype("<u8").tobytes()]
    return sections, rest[more]


def pack_tokens(doc_ids: Sequence[int | None], documents: Sequence[np.ndarray]) -> bytes:
    """The content of a file that holds ``documents``, an array of ids each, in the order given."""
    levels, rest = [], np.concatenate([np.zeros(0, np.uint32), *documents]).astype(np.uint32)
    while len(rest) or not levels:
        sections, rest = _level(rest)
        levels.append(b"".join(sections))
    starts = np.cumsum([0, *map(len, documents)], dtype="<u8")
    known = np.array([i is not None for i in doc_ids], np.uint8)
    ids = np.array([i or 0 for i in doc_ids], "<i8")
    return b"".join([MAGIC, np.array([len(ids), len(levels)], "<u8").tobytes(), ids.tobytes(), known.tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Random access to an open token file; only the bytes that a call needs are read."""

    def __init__(self, file):
        self.file = file
        if self._bytes(0, 8) != MAGIC:
            raise ValueError("not a token file")
        documents, levels = self._array("<u8", 8, 2).tolist()
        at = 24
        self.doc_ids = self._array("<i8", at, documents)
        at += 8 * documents
        self.known = self._array("u1", at, documents).astype(bool)
        at += documents
        self.starts = self._array("<u8", at, documents + 1).astype(np.int64)
        at += 8 * (documents + 1)
        self.levels = []
        for _ in range(levels):
            count = int(self._array("<u8", at, 1)[0])
            chunks = at + 8
            bitmap = chunks + count
            ranks = bitmap + -(-count // 8)
            self.levels.append((chunks, bitmap, ranks))
            at = ranks + 8 * -(-count // BLOCK)

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _array(self, kind: str, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self._bytes(at, np.dtype(kind).itemsize * count), kind)

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids at the places from ``start`` to before ``end``."""
        if end <= start:
            return np.zeros(0, np.uint32)
        chunks, bitmap, ranks = self.levels[level]
        values = self._array("u1", chunks + start, end - start).astype(np.uint32)
        first = start // BLOCK * BLOCK
        marks = np.unpackbits(self._array("u1", bitmap + first // 8, -(-end // 8) - first // 8), bitorder="little")[: end - first]
        more = marks[start - first :].astype(bool)
        if more.any():
            below = int(self._array("<u8", ranks + 8 * (start // BLOCK), 1)[0]) + int(marks[: start - first].sum())
            values[more] |= self.tokens(below, below + int(more.sum()), level + 1) << CHUNK_BITS
        return values

    def document(self, number: int) -> np.ndarray:
        return self.tokens(int(self.starts[number]), int(self.starts[number + 1]))


def _word_ids(words: list[str], tokenizer) -> Iterator[bytes]:
    """The ids of each word. Many go into one text, parted by a character that has an id of its own, as a call for each would take twice as long."""
    mark = tokenizer.encode("\0", add_special_tokens=False).ids
    groups = [words[at : at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
    for group, found in zip(groups, tokenizer.encode_batch_fast([" \0 ".join(group) for group in groups], add_special_tokens=False)):
        ids = np.array(found.ids, np.uint32)
        cuts = np.flatnonzero(ids == mark[0])
        if len(mark) == 1 and len(cuts) == len(group) - 1:
            data, ends = ids.tobytes(), [-4, *(4 * cuts).tolist(), 4 * len(ids)]
            yield from (data[start + 4 : end] for start, end in zip(ends[:-1], ends[1:]))
        else:  # a word has the character too
            yield from (np.array(own.ids, np.uint32).tobytes() for own in tokenizer.encode_batch_fast(group, add_special_tokens=False))


def _encode(texts: Sequence[str | None], vocabulary) -> list[np.ndarray]:
    """Ids of whole texts. The tokenizer drops blanks and never joins what they part, so each distinct word is encoded once."""
    key = hash(vocabulary.value)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        _tokenizers.clear()
        _tokenizers[key] = Tokenizer.from_str(vocabulary.value), {}, {}
    tokenizer, known, older = _tokenizers[key]
    texts = [(text or "").replace("\n", " ") for text in texts]
    # Fewer words are different without capitals and the signs after them, where the vocabulary makes nothing of either.
    if tokenizer.encode("Ab").ids == tokenizer.encode("ab").ids:
        texts = [text.lower() if text.isascii() else text for text in texts]
    whole = pa.array(texts, pa.large_string())
    if tokenizer.encode("ab. ab, ").ids == tokenizer.encode("ab . ab , ").ids:
        whole = pc.replace_substring_regex(whole, "([a-z])([.,]) ", r"\1 \2 ")
    split = pc.split_pattern(whole, " ")
    words = split.flatten().dictionary_encode()
    names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [name for name in names if name not in known]
    known.update({name: older[name] for name in new if name in older})
    new = [name for name in new if name not in older]
    known.update(zip(new, _word_ids(new, tokenizer)))

    ids = [known[name] for name in names]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), np.frombuffer(b"".join(ids), np.uint32))
    places = words.indices.to_numpy()
    every = lists.take(words.indices).flatten().to_numpy()
    bounds = np.append(0, np.cumsum(sizes[places]))[split.offsets.to_numpy()].tolist()
    if len(known) > KNOWN_WORDS:  # what isn't used again goes next time
        _tokenizers[key] = tokenizer, {}, known
    return [np.append(every[start:end], np.uint32(END_ID)) for start, end in zip(bounds[:-1], bounds[1:])]


_MANIFEST = "file string, tokens long, doc_id long, tie long, row long"


def _write(folder: str, vocabulary):
    """Write a task's documents to new files. Each gets its final name when complete, so a task that is run again leaves no half file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = fs.FileSystem.from_uri(folder)
        ids, documents, first, count = [], [], None, 0

        def close() -> pd.DataFrame:
            name = uuid.uuid4().hex
            with files.open_output_stream(f"{path}/{name}.part", compression=None) as out:
                out.write(pack_tokens(ids, documents))
            files.move(f"{path}/{name}.part", f"{path}/{name}.tokens")
            return pd.DataFrame([(f"{folder}/{name}.tokens", count, *first)], columns=["file", "tokens", "doc_id", "tie", "row"]).astype({"doc_id": "Int64"})

        for batch in batches:
            own = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, found, tie, row in zip(own, _encode(batch["text"].tolist(), vocabulary), batch["tie"], batch["row"]):
                first = first or (doc_id, tie, row)
                ids.append(doc_id)
                documents.append(found)
                count += len(found)
                if count >= FILE_TOKENS:
                    yield close()
                    ids, documents, first, count = [], [], None, 0
        if ids:
            yield close()

    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all ``docs(doc_id, text)`` under ``folder``, by ascending ``doc_id``; returns ``(file, tokens, start)``.

    ``start`` is the number of tokens in all files before this one. Documents end with an id of their
    own, which is all that a null or empty text has. Rows without an id come first, and rows with the same id stand side by side.
    Files hold about ``FILE_TOKENS`` tokens, or one longer document. ``vocabulary`` is a file of the tokenizers library that drops white space, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names; only the driver reads it.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as lines:
        shared = spark.sparkContext.broadcast(lines.read())
    # The row number lets a range end within rows that are otherwise equal.
    order = ["doc_id", "tie", "row"]
    rows = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"), F.monotonically_increasing_id().alias("row"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = saved(ranged.mapInPandas(_write(full_path(spark, folder), shared), _MANIFEST), "token-file-list")
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.select("file", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, base in zip(batch["file"], batch["start"]):
            files, path = fs.FileSystem.from_uri(name)
            with files.open_input_file(path) as opened:
                file = TokenFile(opened)
                at = 0
                while at < len(file.doc_ids):
                    low = int(file.starts[at])
                    end = max(at + 1, int(np.searchsorted(file.starts, low + READ_TOKENS, "right")) - 1)
                    ids = file.tokens(low, int(file.starts[end])).astype("<u4")
                    bounds = file.starts[at : end + 1]
                    sums = [zlib.crc32(ids[a - low : b - low]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    doc_ids = pd.array(file.doc_ids[at:end], "Int64")
                    doc_ids[~file.known[at:end]] = pd.NA
                    yield pd.DataFrame({"doc_id": doc_ids, "start": base + bounds[:-1], "n_tokens": np.diff(bounds), "ids_crc32": sums})
                    at = end


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files ``(file, start)``, about a task for each file."""
    files = files.select("file", "start")
    # The number is given, as Spark would put the few bytes of many names into one task.
    return files.repartition(max(1, files.count()), "file").mapInPandas(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to files in shared storage and return what the files hold, a row per document.

    No rows give no rows; further columns are ignored. A very long text is encoded as a whole, in the memory of one task.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    return read_token_files(write_token_files(docs, own_folder(spark, "tokens"), vocabulary))


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files of the whole corpus."""
    return store_tokens(read_table(spark, folder, "documents"))
