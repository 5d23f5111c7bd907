"""Token ids of a corpus in packed binary files.

Ids are packed with Simple-8b: every 64-bit word starts with a 4-bit selector that
says how many ids of which width fill its other 60 bits. An id of more than 60 bits
is escaped: selector 0, then the id in a word of its own.

A file holds blocks of packed words, then its index:

    words of block 0, words of block 1, ...            little-endian unsigned 64-bit
    first word of each block, and the end               unsigned 64-bit
    first id of each block, and the end                 unsigned 64-bit
    id of each document                                 signed 64-bit
    ids in each document                                unsigned 64-bit
    number of blocks, number of documents, magic        unsigned 64-bit

so any block can be found and decoded on its own with a few array operations.
Files are numbered in document order; each holds a contiguous range of documents.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import work_dir
from ..sinks.files import resolve
from ..sources.tables import read_table
from .common import own_columns, prepare_workers, stored

# (ids in a word, bits of each) by selector; selector 0 is the escape.
SELECTORS = [(1, 64), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10),
             (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
MAGIC = int.from_bytes(b"S8BTOKEN", "little")
BLOCK_IDS = 1 << 18
# Distinct words whose ids a worker remembers; a bound on memory, not on results.
REMEMBERED_WORDS = 1_500_000
# New words that are encoded as one text.
WORDS_AT_ONCE = 100
# Marks that often follow a word directly.
MARKS = b".,;:!?"

MANIFEST = "part int, path string, n_docs long, n_ids long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray) -> np.ndarray:
    """The Simple-8b words of ``ids`` (unsigned 64-bit)."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    # How many of the widths are too narrow for each id; beyond the end, none.
    widest, reach = np.zeros(n + 60, np.uint8), 1
    for _, width in SELECTORS[1:]:
        widest[:n] += ids >= np.uint64(1 << width)
    choice = np.zeros(n, np.uint8)
    for selector in range(len(SELECTORS) - 1, 0, -1):
        # From the widest of the next ``reach`` ids to the widest of the next ``more`` ones besides.
        more = SELECTORS[selector][0] - reach
        widest, reach = np.maximum(widest[:len(widest) - more], widest[more:]), reach + more
        np.copyto(choice, selector, where=widest[:n] < selector)
    starts, i, steps = [], 0, np.array([count for count, _ in SELECTORS])[choice].tolist()
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, np.int64)
    chosen = choice[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == 0)[:-1]]) if len(starts) else starts
    words = np.zeros(len(starts) + int((chosen == 0).sum()), np.uint64)
    words[place[chosen == 0] + 1] = ids[starts[chosen == 0]]
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector in np.unique(chosen[chosen > 0]).tolist():
        count, width = SELECTORS[selector]
        rows = chosen == selector
        at = starts[rows]
        word = np.full(len(at), selector << 60, np.uint64)
        for k in range(count):
            word |= padded[at + k] << np.uint64(k * width)
        words[place[rows]] = word
    return words


def unpack(words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids packed in ``words``."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors == 0).any():
        # The word after an escape is a plain id, whatever its top bits say.
        plain, escapes = np.zeros(len(words), bool), np.flatnonzero(selectors == 0)
        for i in escapes.tolist():
            if not plain[i]:
                plain[i + 1] = True
        heads = np.flatnonzero(~plain)
    else:
        heads = np.arange(len(words))
    chosen = selectors[heads]
    counts = np.array([c for c, _ in SELECTORS])[chosen]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(chosen).tolist():
        count, width = SELECTORS[selector]
        rows = chosen == selector
        if selector == 0:
            out[first[rows]] = words[heads[rows] + 1]
            continue
        for k in range(count):
            out[first[rows] + k] = words[heads[rows]] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return out[:n_ids]


class WordEncoder:
    """Ids of texts by a tokenizer that never joins characters across white space.

    Each word is encoded once and remembered, which equals encoding whole texts and
    is several times faster on prose.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        # A byte-level vocabulary has one id for a NUL that stands alone, and no other text gives that id.
        self.mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        # Which ids end a piece of text, if the vocabulary says so.
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.last = None
        if suffix:
            self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.last[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # Whether the vocabulary tells capitals apart, and whether marks after a word are tokens of their own.
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        small = "abcdefghijklmnopqrstuvwxyz"
        self.caseless = all(ids(f"{a}{a.upper()}{a}") == ids(3 * a) for a in small)
        self.marks = {mark: np.array(ids(chr(mark)), "<u4").tobytes() for mark in MARKS
                      if all(ids(f"{a}{a}{chr(mark)}") == ids(2 * a) + ids(chr(mark)) for a in small + "0123456789")}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.encode().split() for text in texts]
        used = set().union(*split)
        if len(self.known) > REMEMBERED_WORDS:
            # Words in use now are the likeliest to come again.
            self.known = {word: self.known[word] for word in used if word in self.known}
        # Forms of one word are encoded once: without the mark after it and, if capitals do not count, in lower case.
        forms = list(used.difference(self.known))
        stems = [word[:-1] if word[-1] in self.marks and word[-2:-1].isalnum() else word for word in forms]
        plain = [stem.lower() if stem.isalpha() else stem for stem in stems] if self.caseless else stems
        new = set(plain).difference(self.known)
        letters = [word for word in new if word.decode().isalpha()] if self.last is not None else []
        for words, learn in ((letters, self.learn_letters), (list(new.difference(letters)), self.learn)):
            for k in range(0, len(words), WORDS_AT_ONCE):
                learn(words[k:k + WORDS_AT_ONCE])
        for word, stem, known in zip(forms, stems, map(self.known.__getitem__, plain)):
            self.known[word] = known if len(stem) == len(word) else known + self.marks[word[-1]]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, skipped: int) -> None:
        """Cut the ids of all words at the end of each, leaving out ``skipped`` ids after it."""
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = data[start:end]
            start = end + 4 * skipped

    def learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters alone together. Each is one piece to the vocabulary, whose last id is marked as such."""
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(words):
            self.remember(words, ids, ends, 0)
        else:
            self.learn(words)

    def learn(self, words: list[bytes]) -> None:
        """Encode words together, with marks between them that show where each one's ids end."""
        found = self.tokenizer.encode_batch_fast([b" \0 ".join([*words, b""]).decode()], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else ()
        if len(ends) == len(words):
            self.remember(words, ids, ends, 1)
        else:
            # A word has the mark in itself.
            for word in words:
                self.known[word] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _write_files(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, name = TaskContext.get().partitionId(), None
        first_words, first_ids, doc_ids, lengths, pending = [0], [0], [], [], []
        waiting, stream = 0, None
        end = np.array([end_id], "<u4").tobytes()

        def flush() -> None:
            nonlocal pending, waiting
            ids = np.frombuffer(b"".join(pending), "<u4")
            for k in range(0, len(ids), BLOCK_IDS):
                block = ids[k:k + BLOCK_IDS]
                words = pack(block)
                stream.write(words.astype("<u8").tobytes())
                first_words.append(first_words[-1] + len(words))
                first_ids.append(first_ids[-1] + len(block))
            pending, waiting = [], 0

        for batch in batches:
            if not batch.num_rows:
                continue
            if stream is None:
                # A name of its own for each attempt: a repeated task never touches the file of another.
                name = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.s8b"
                filesystem, path = resolve(name)
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                stream = filesystem.open_output_stream(path)
            doc_ids += batch["doc_id"].to_pylist()
            for ids in encoder(tokenizer).encode([text or "" for text in batch["text"].to_pylist()]):
                pending += (ids, end)
                lengths.append(len(ids) // 4 + 1)
                waiting += lengths[-1]
                if waiting >= BLOCK_IDS:
                    flush()
        if stream is not None:
            flush()
            for values in (first_words, first_ids):
                stream.write(np.array(values, "<u8").tobytes())
            stream.write(np.array([-1 if d is None else d for d in doc_ids], "<i8").tobytes())
            stream.write(np.array([*lengths, len(first_ids) - 1, len(lengths), MAGIC], "<u8").tobytes())
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [name],
                                              "n_docs": [len(lengths)], "n_ids": [first_ids[-1]]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode the ``text`` of every document and write packed files in ascending ``doc_id`` order.

    Returns the manifest, one row per file: part, path, n_docs, n_ids. Only files it
    names belong to the result; a task that was repeated may leave another behind.
    A null text is empty, so its document is the end id alone. A null ``doc_id`` comes
    first and is stored as -1. Repeated rows are all written, copies of one id by text.
    ``docs`` may hold any other columns. An empty table gives no file and no row.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    ordered = (own_columns(docs, ["doc_id", "text"])
               .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(_write_files(folder, tokenizer, end_id), MANIFEST), "token-manifest")


def read_documents(path: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each document of one packed file: its id, and its token ids in pieces as they are decoded."""
    filesystem, inner = resolve(path)
    with filesystem.open_input_file(inner) as file:
        size = file.size()
        file.seek(size - 24)
        n_blocks, n_docs, magic = np.frombuffer(file.read(24), "<u8").tolist()
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        file.seek(size - 24 - 16 * (n_blocks + 1) - 16 * n_docs)
        first_word = np.frombuffer(file.read(8 * (n_blocks + 1)), "<u8").astype(np.int64)
        first_id = np.frombuffer(file.read(8 * (n_blocks + 1)), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8").tolist()
        lengths = np.frombuffer(file.read(8 * n_docs), "<u8").tolist()
        block, left = -1, np.zeros(0, np.uint64)
        for doc_id, length in zip(doc_ids, lengths):
            pieces = []
            while length:
                if not len(left):
                    block += 1
                    file.seek(8 * int(first_word[block]))
                    words = np.frombuffer(file.read(8 * int(first_word[block + 1] - first_word[block])), "<u8")
                    left = unpack(words, int(first_id[block + 1] - first_id[block]))
                pieces.append(left[:length])
                length -= len(pieces[-1])
                left = left[len(pieces[-1]):]
            yield doc_id, pieces


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            start, out = row["first_id"], []
            for doc_id, pieces in read_documents(row["path"]):
                crc = 0
                for piece in pieces:
                    crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                n = sum(map(len, pieces))
                out.append((doc_id, start, n, crc))
                start += n
            columns = [pa.array(values, pa.int64()) for values in zip(*out)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read packed files back: per document its first position, number of ids and their checksum."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))
    # One row per file: spread them, since each stands for a whole file to decode.
    spread = files.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(_digest_files, DIGESTS)


def token_output(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as packed token files under ``folder`` and describe each document read back."""
    target = folder or work_dir(docs.sparkSession, "token-files")
    return token_digests(write_token_files(docs, target, tokenizer))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of every document, and per document its place, length and checksum in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_output(read_table(spark, tables_dir, "documents"), tokenizer)
