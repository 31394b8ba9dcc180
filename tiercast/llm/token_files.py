"""Token ids of a corpus in Arrow files of equal-length sequences.

Each file is an Arrow IPC file. Its record batches hold a column ``ids`` of
fixed-size lists, the corpus cut into sequences of equal length, and a column
``mask`` of the same shape that is false where the last sequence is filled up.
A reader maps the file and takes any sequence without copying or decoding.
Beside each file lies an index of the documents in it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from tiercast.llm.pretokens import is_unsettled, splitter
from tiercast.llm.shared import documents, keep, ordered_ranges, read_text, tokenizer_path
from tiercast.session import run_folder

#: Ids in a sequence, and sequences in a record batch.
LENGTH, BATCH = 2048, 256
#: Pieces whose ids a worker remembers; beyond it starts afresh.
REMEMBERED = 1_200_000


class PieceEncoder:
    """Encodes texts with the tokenizer library, each distinct piece only once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.library = Library.from_str(tokenizer_json)
        self.special = tuple(t.content for t in self.library.get_added_tokens_decoder().values())
        self.split = splitter(keep_spaces=True)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the library encodes it whole."""
        whole = [is_unsettled(t) or any(s in t for s in self.special) for t in texts]
        cut = [[] if w else self.split(t) for t, w in zip(texts, whole, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        new = [p for p in set().union(*cut) if p not in known]
        if new:
            found = self.library.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            stops = np.searchsorted(np.array(found.word_ids), np.arange(len(new)), side="right") * 4
            raw = ids.tobytes()
            known.update(zip(new, (raw[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist(), strict=False)), strict=True))
        return [np.array(self.library.encode(t, add_special_tokens=False).ids, dtype="<u4") if w
                else np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<u4")
                for t, w, pieces in zip(texts, whole, cut, strict=True)]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


class SequenceWriter:
    """Writes a stream of ids as equal-length sequences with masks."""

    def __init__(self, sink, id_type: pa.DataType, length: int = LENGTH):
        self.length, self.dtype = length, id_type.to_pandas_dtype()
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held, self.n = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n += len(ids)
        if self.n >= self.length * BATCH:
            self._write(self.n - self.n % (self.length * BATCH))

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, self.dtype)
        self.held, self.n = [ids[n:]], len(ids) - n
        for at in range(0, n, self.length * BATCH):
            part = ids[at:min(at + self.length * BATCH, n)]
            blank = -len(part) % self.length
            mask = np.arange(len(part) + blank) < len(part)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(np.append(part, np.zeros(blank, self.dtype))), type=self.schema.types[0]),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), type=self.schema.types[1])], schema=self.schema))

    def close(self) -> None:
        self._write(self.n)
        self.file.close()


class SequenceReader:
    """Random access to the ids of a file; local files are mapped, not read."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.types[0].list_size

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from position ``start`` to ``stop`` of the file's stream; a view where one batch holds them."""
        size = self.length * BATCH
        views = []
        for batch in range(start // size, -(-stop // size)):
            flat = self.file.get_batch(batch).column(0).flatten().to_numpy()
            views.append(flat[max(0, start - batch * size):stop - batch * size])
        return views[0] if len(views) == 1 else np.concatenate(views) if views else np.zeros(0, np.uint16)


def write_token_files(df: DataFrame, tokenizer_json: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``df`` (doc_id, text) into sequence files in ``folder``, in ascending doc_id order.

    Every document ends with ``end_id``; null and empty texts consist of it
    alone. ``folder`` must be reachable by every executor. Returns one row per
    file: its range_id (files ascend with it), path, documents and ids. Files
    get fresh names, so a repeated task never touches those of an earlier one.
    """
    config = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows, _ = ordered_ranges(df, "doc_id")

    def write(batches):
        encoder = _encoder(config.value)
        kind = pa.uint16() if encoder.library.get_vocab_size() <= 1 << 16 else pa.uint32()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        now, name, sink, out, index, total = None, "", None, None, [], 0

        def finish() -> pa.RecordBatch:
            out.close()
            sink.close()
            ids, sizes = (np.concatenate(x) for x in zip(*index, strict=True))
            table = pa.table({"doc_id": ids, "n_tokens": sizes})
            with store.open_output_stream(f"{root}/{name}.index") as f, pa.ipc.new_file(f, table.schema) as w:
                w.write_table(table)
            return pa.RecordBatch.from_pydict({"range_id": [now], "path": [f"{folder}/{name}"], "n_docs": [len(ids)], "n_ids": [total]},
                                              schema=pa.schema([("range_id", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ranges = part.column("range_id").to_numpy()
                encoded = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                docs = part.column("doc_id").to_numpy()
                for range_id in np.unique(ranges).tolist():
                    if range_id != now:
                        if out:
                            yield finish()
                        now, name, index, total = range_id, f"ids-{range_id:06d}-{uuid.uuid4().hex[:12]}.arrow", [], 0
                        sink = store.open_output_stream(f"{root}/{name}")
                        out = SequenceWriter(sink, kind)
                    own = np.flatnonzero(ranges == range_id)
                    for i in own.tolist():
                        out.add(np.append(encoded[i], np.uint32(end_id)))
                    sizes = np.array([len(encoded[i]) + 1 for i in own.tolist()], dtype=np.int64)
                    index.append((docs[own], sizes))
                    total += int(sizes.sum())
        if out:
            yield finish()

    return keep(rows.where("not borrowed").select("range_id", "doc_id", "text")
                .mapInArrow(write, "range_id int, path string, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # One row per file: small enough to add up in order in one task.
    placed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(
        Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(f"{name}.index") as f:
                    index = pa.ipc.open_file(f).read_all()
                reader, sizes = SequenceReader(path), index.column("n_tokens").to_numpy()
                stops = np.cumsum(sizes)
                sums = [zlib.crc32(reader.ids(b - n, b).astype("<u4")) for b, n in zip(stops.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [index.column("doc_id").combine_chunks(), pa.array(stops - sizes + first), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select("range_id", "path", "first").repartitionById(n, F.col("range_id") % n)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to sequence files, then read them back: place, length and checksum."""
    files = write_token_files(documents(spark, folder), read_text(tokenizer_path("byte_bpe_50k.json")),
                              run_folder(spark, "token-sequences"), end_id=0)
    return read_token_files(files)
