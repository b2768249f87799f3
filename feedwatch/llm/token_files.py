"""Texts as token ids in compressed binary files.

A file holds the ids of many documents in a row, in the blocks of :mod:`feedwatch.llm.id_coder`, then
an index: each document's id and its number of token ids. Files follow each other in the order of the
document ids, so a document's place in the whole corpus is known from the index alone.

File: ``TIDS0001``, blocks, index (an Arrow stream), and 8 bytes with the index's place.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwatch.llm import id_coder
from feedwatch.llm.part_files import create_part, open_part, spread

MAGIC = b"TIDS0001"
#: Texts are tokenized together until they hold so many bytes.
TEXT_BYTES = 1 << 20
#: Distinct words whose ids a Python worker remembers.
WORDS = 200_000

_known: dict[str, dict[str, bytes]] = {}


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def splits_at_blanks(path: str) -> bool:
    """Whether a text has the ids of its words, one after the other: true of tokenizers that take
    letters, in any case, apart from other signs and drop white space."""
    t = _tokenizer(path)
    trial = "It's  A b,c.\n\tÄ́ x1, (so)... 'Tis 你好。 - y z. 12,5 é.,"
    return _ids(t, [trial])[0] == [i for word in _ids(t, trial.lower().replace(", ", " , ").split(" ")) for i in word]


def _ids(t: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in t.encode_batch_fast(texts, add_special_tokens=False)]


def _by_word(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts, and each text's number of ids. Every distinct word is tokenized once."""
    # A comma or full stop that ends a word is a word of its own; so fewer words are distinct.
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"(\pL)([.,]+)([ \n]|$)", r"\1 \2\3")
    words = pc.ascii_split_whitespace(plain)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    known = _known.setdefault(path, {})
    if len(known) > WORDS:
        known.clear()
    new = [w for w in distinct if w not in known]
    for part in batched(new, 10_000):
        known.update(zip(part, (np.array(i, dtype="<u4").tobytes() for i in _ids(_tokenizer(path), list(part))), strict=True))
    found = [known[w] for w in distinct]
    ends = np.cumsum([0, *map(len, found)]) // 4
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<u4")))
    at = coded.indices
    sizes = np.diff(ends)[at.to_numpy()]
    total = np.concatenate([[0], np.cumsum(sizes)])
    per_text = np.diff(total[words.offsets.to_numpy()])
    return ids.take(at).flatten().to_numpy(), per_text


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and each text's number of ids, as the tokenizer file gives them
    for whole texts without added special tokens. Nulls are empty."""
    texts = texts.cast(pa.string()).fill_null("")
    if splits_at_blanks(path):
        # Names of special tokens are matched before a text is lower-cased. The tokenizer composes letters and
        # marks before it lower-cases, Arrow doesn't, and a capital I with a dot becomes two characters there.
        special = pc.match_substring_regex(texts, r"<\||\x{130}|\pM")
        ids, sizes = _by_word(pc.if_else(special, "", texts), path)
        rows = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        if len(rows):
            ends = np.cumsum(sizes)[rows]
            whole = [np.array(x, dtype=ids.dtype) for x in _ids(_tokenizer(path), texts.take(pa.array(rows)).to_pylist())]
            ids = np.concatenate([p for pair in zip(np.split(ids, ends), [*whole, ids[:0]], strict=True) for p in pair])
            sizes = sizes.copy()
            sizes[rows] = [len(x) for x in whole]
        return ids, sizes
    lists = _ids(_tokenizer(path), texts.to_pylist())
    return np.fromiter((i for x in lists for i in x), dtype=np.uint32), np.array([len(x) for x in lists], dtype=np.int64)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about TEXT_BYTES."""
    size = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())])
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(size, size[first] + TEXT_BYTES, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, to files in ``folder``.

    ``tokenizer`` is the path of a tokenizer file that all executors can read. Documents are in
    ascending order of ``id_col``; rows that share an id stand next to each other, in the order of their
    texts, and rows without one come first. A null or empty text has the end id only. Other columns are
    not written. Returns ``part, path, n_ids`` of the files; the table is stored in the folder, so
    reading it writes nothing again.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, index, held, waiting, total = None, [], [], 0, 0
        for whole in batches:
            for batch in _parts(whole):
                if out is None:
                    path, out = create_part(folder, ".tids")
                    out.write(MAGIC)
                ids, sizes = token_ids(batch.column(1), tokenizer)
                held.append(np.insert(ids, np.cumsum(sizes), end_id))
                index.append(pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes + 1)], names=["id", "n"]))
                waiting, total = waiting + len(held[-1]), total + len(held[-1])
                if waiting >= id_coder.BLOCK:
                    left = np.concatenate(held)
                    while len(left) >= id_coder.BLOCK:
                        out.write(id_coder.encode_block(left[: id_coder.BLOCK]))
                        left = left[id_coder.BLOCK :]
                    held, waiting = [left.copy()], len(left)
            pa.default_memory_pool().release_unused()
        if out is None:
            return
        if waiting:
            out.write(id_coder.encode_block(np.concatenate(held)))
        place = out.tell()
        with pa.ipc.new_stream(out, index[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for batch in index:
                stream.write_batch(batch)
        out.write(struct.pack("<Q", place))
        out.close()
        part = int(path.rpartition("/part-")[2].partition("-")[0])
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [total]})

    listing = f"{folder}/_files"
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, "part long, path string, n_ids long").write.parquet(listing)
    return docs.sparkSession.read.parquet(listing).withMetadata("path", {"id_type": kind})


def _documents(path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Index rows and their ids, as the blocks of a file are decoded."""
    with open_part(path) as file:
        size = file.size()
        file.seek(size - 8)
        (place,) = struct.unpack("<Q", file.read(8))
        file.seek(place)
        index = pa.ipc.open_stream(file.read(size - 8 - place)).read_all().combine_chunks().to_batches()
        file.seek(0)
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"not a token file: {path}")
        ids, at = np.zeros(0, dtype=np.int64), len(MAGIC)
        for rows in index:
            ends = np.cumsum(rows.column(1).to_numpy())
            done, base = 0, 0
            while done < len(rows):
                # As many documents as are decoded; more blocks where not even one is.
                last = int(np.searchsorted(ends, base + len(ids), side="right"))
                if last > done:
                    taken = int(ends[last - 1]) - base
                    yield rows.slice(done, last - done), ids[:taken]
                    ids, base, done = ids[taken:], int(ends[last - 1]), last
                else:
                    more = [ids]
                    while sum(map(len, more)) < ends[done] - base:
                        block, at = _next_block(file, at)
                        more.append(block)
                    ids = np.concatenate(more)


def _next_block(file: pa.NativeFile, at: int) -> tuple[np.ndarray, int]:
    file.seek(at)
    head = file.read(id_coder.HEAD_BYTES)
    ids, size = id_coder.decode_block(head + file.read(id_coder.body_bytes(head)))
    return ids, at + size


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in files that :func:`write_token_files` lists.

    Returns ``id, start, ids``: the number of ids of all documents before it, and its own ids, the end
    id included, as little-endian unsigned 32-bit integers. A damaged file fails with ValueError.
    """
    kind = files.schema["path"].metadata["id_type"]
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start = file["start"]
                for rows, ids in _documents(file["path"]):
                    ends = np.concatenate([[0], np.cumsum(rows.column(1).to_numpy())])
                    data = pa.py_buffer(ids.astype("<u4").tobytes())
                    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends * 4), data])
                    yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(start + ends[:-1]), packed.cast(pa.binary())], names=["id", "start", "ids"])
                    start += int(ends[-1])

    return spread(placed).mapInArrow(read, f"id {kind}, start long, ids binary")
