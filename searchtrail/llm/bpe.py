"""Byte-level BPE encoding and decoding, with overlapping chunks to support texts of any length.

A long text is split into overlapping chunks that are pre-tokenised in separate tasks. A chunk starts at an
arbitrary character, so its first pre-tokens may be wrong. Once two scans share a boundary, however, they agree
from that point on. Adjacent chunks are therefore aligned at their first common boundary, and each chunk encodes
the pre-tokens between its two split points. A text that fits in one chunk is encoded without a shuffle.

The token ids are identical to those from a single scan of the whole text. Special tokens are treated as ordinary
text. A null text is treated as empty and has no ids. Every input row produces one output row, even if its
``doc_id`` is null or duplicated; an empty input produces an empty result.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from searchtrail.errors import InvalidArgumentError
from searchtrail.llm.arrays import lengths_to_offsets
from searchtrail.llm.bpe_merges import BpeEncoder
from searchtrail.llm.tasks import Columns, batch_column, map_batches, text_or_empty
from searchtrail.operators.joins import repartition_for_fanout
from searchtrail.storage.paths import StoragePath
from searchtrail.storage.scratch import materialize

# Pre-tokeniser regex of the public 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# A boundary this close to the end of a chunk may be an artefact of truncation.
_LOOKAHEAD_CHARS = 3


@dataclass(frozen=True)
class Vocabulary:
    """Rank file contents (one base64 token and its rank per line) and a split pattern that must not use lookbehind."""

    rank_lines: str
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file from any file system that Spark can access."""
        vocabulary = cls(StoragePath(spark, path).read_text(), pattern)
        ranks = vocabulary.ranks()
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidArgumentError(
                f"{path} is not a byte-level vocabulary: some bytes have no rank"
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_lines.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }


class _Codec:
    """Worker-side encoder and decoder that holds the merge tables and the compiled split pattern."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = BpeEncoder(vocabulary.ranks())
        self._splitter = regex.compile(vocabulary.pattern)

    def boundaries(self, text: str) -> list[int]:
        """Return the start offset of each pre-token."""
        return [match.start() for match in self._splitter.finditer(text)]

    def encode(
        self, texts: list[str], starts: list[int], ends: list[int | None]
    ) -> pa.ListArray:
        """Encode each text from its start to its optional end offset. Each distinct pre-token is encoded only once."""
        pre_tokens_by_text = pa.array(
            map(self._pre_tokens, texts, starts, ends), pa.list_(pa.string())
        )
        pre_tokens = pre_tokens_by_text.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._merges.encode(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens_by_text.offsets), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._merges.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._merges.tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _pre_tokens(self, text: str, start: int, end: int | None) -> list[str]:
        if end is None:
            return self._splitter.findall(text, start, concurrent=False)
        # Don't truncate the text at the end offset: the pattern uses lookahead.
        matches = self._splitter.finditer(text, start)
        return [
            match[0] for match in takewhile(lambda match: match.start() < end, matches)
        ]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row of ``docs``. Only ``doc_id`` and ``text`` are read.

    :param round_trip: also return the ``decoded`` column that :func:`decode_tokens` would add. Calling that
        function on the result instead would need a second Python worker in every task.
    """
    if not _LOOKAHEAD_CHARS < overlap_chars <= chunk_chars:
        raise InvalidArgumentError(
            f"the overlap must exceed {_LOOKAHEAD_CHARS} characters and fit into a chunk"
        )
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select("doc_id", text_or_empty())
    is_long = octet_length("text") > chunk_chars
    short_texts = texts.filter(~is_long).withColumns(
        {"start": lit(0), "end": lit(None).cast("int")}
    )
    chunks = _pre_tokenise_chunks(
        texts.filter(is_long), vocab_broadcast, chunk_chars, overlap_chars
    )
    ordered_chunk_ids = sort_array(collect_list(struct("chunk_no", "token_ids")))[
        "token_ids"
    ]
    encoded_long_texts = (
        _encode_spans(_align_chunk_boundaries(chunks, chunk_chars), vocab_broadcast)
        .groupBy("text_no", "doc_id")
        .agg(flatten(ordered_chunk_ids).alias("token_ids"))
        .drop("text_no")
    )
    if round_trip:
        encoded_long_texts = decode_tokens(encoded_long_texts, vocabulary)
    return _encode_spans(short_texts, vocab_broadcast, round_trip).unionByName(
        encoded_long_texts
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded``, the concatenated raw bytes of the tokens.

    The bytes are not decoded as UTF-8, since a token may contain a partial character. ``decoded`` is null if
    ``token_ids`` is null or contains a null or unknown id.
    """
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = df.select("doc_id", "token_ids")

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            **_select_columns(batch, ["doc_id", "token_ids"]),
            "decoded": _get_cached_codec(vocab_broadcast.value).decode(
                batch["token_ids"]
            ),
        }

    return map_batches(encoded, decode_batch, f"{_schema_ddl(encoded)}, decoded binary")


def _pre_tokenise_chunks(
    texts: DataFrame, vocab_broadcast: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into chunks and find the pre-token boundaries in both overlaps, relative to each overlap's start."""

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            chunks = [
                text[start : start + chunk_chars + overlap_chars]
                for start in range(0, len(text), chunk_chars)
            ]
            key_columns = _select_columns(
                batch.select(["doc_id", "text_no"]).take([row_idx] * len(chunks)),
                ["doc_id", "text_no"],
            )
            yield {**key_columns, "text": chunks, "chunk_no": range(len(chunks))}

    def find_overlap_boundaries(chunks: list[str]) -> Iterator[dict]:
        for chunk in chunks:
            starts = _get_cached_codec(vocab_broadcast.value).boundaries(chunk)
            max_safe_offset = chunk_chars + overlap_chars - _LOOKAHEAD_CHARS
            tail = [
                start - chunk_chars
                for start in [*starts, len(chunk)]
                if chunk_chars <= start <= max_safe_offset
            ]
            yield {
                "head": [
                    start for start in [*starts, len(chunk)] if start < overlap_chars
                ],
                "tail": tail,
            }

    # Materialize the generated ids before the shuffle, so that a task retry cannot assign a text a different id.
    texts_with_ids = materialize(
        texts.withColumn("text_no", monotonically_increasing_id()), "long-texts"
    )
    chunks = repartition_for_fanout(
        map_batches(
            texts_with_ids,
            split_into_chunks,
            f"{_schema_ddl(texts_with_ids)}, chunk_no int",
        ),
        ["text_no", "chunk_no"],
    )
    boundaries_col = batch_column(
        texts.sparkSession,
        find_overlap_boundaries,
        "struct<head: array<int>, tail: array<int>>",
        "text",
    )
    return chunks.withColumn("boundaries", boundaries_col)


def _align_chunk_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Add the ``start`` and ``end`` offsets of the span that each chunk should encode.

    Adjacent chunks have no common boundary if a pre-token extends past the overlap. The boundaries of all later
    chunks are then unverified, so the rest of the text is merged into the last aligned chunk.
    """
    text_window = Window.partitionBy("text_no").orderBy("chunk_no")
    first_common_boundary = array_min(
        array_intersect("boundaries.tail", lead("boundaries.head").over(text_window))
    )
    aligned_chunks = chunks.withColumn("seam", first_common_boundary).select(
        "doc_id",
        "text_no",
        "chunk_no",
        "text",
        lag("seam", default=0).over(text_window).alias("start"),
        (col("seam") + chunk_chars).alias("end"),
        F.min(when(isnull("seam"), col("chunk_no")))
        .over(text_window)
        .alias("last_sound"),
    )
    chunk_text = when(isnull("last_sound"), col("text")).otherwise(
        substring("text", 1, chunk_chars)
    )
    spans = aligned_chunks.groupBy(
        "doc_id", "text_no", coalesce("last_sound", "chunk_no").alias("span_no")
    ).agg(
        array_join(
            sort_array(collect_list(struct("chunk_no", chunk_text.alias("text"))))[
                "text"
            ],
            "",
        ).alias("text"),
        *(min_by(name, "chunk_no").alias(name) for name in ("start", "end")),
    )
    return repartition_for_fanout(
        spans.withColumnRenamed("span_no", "chunk_no"), ["text_no", "chunk_no"]
    )


def _encode_spans(
    spans: DataFrame, vocab_broadcast: Broadcast, round_trip: bool = False
) -> DataFrame:
    """Replace ``text``, ``start`` and ``end`` with ``token_ids``, plus ``decoded`` if ``round_trip`` is set."""
    passthrough_df = spans.drop("text", "start", "end")
    passthrough_columns = passthrough_df.columns

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        codec = _get_cached_codec(vocab_broadcast.value)
        token_ids = codec.encode(
            *(batch[name].to_pylist() for name in ("text", "start", "end"))
        )
        decoded = {"decoded": codec.decode(token_ids)} if round_trip else {}
        yield {
            **_select_columns(batch, passthrough_columns),
            "token_ids": token_ids,
            **decoded,
        }

    return map_batches(
        spans,
        encode_batch,
        f"{_schema_ddl(passthrough_df)}, token_ids array<int>"
        + ", decoded binary" * round_trip,
    )


@lru_cache(maxsize=1)
def _get_cached_codec(vocabulary: Vocabulary) -> _Codec:
    """Return the codec for a vocabulary, cached so that a Python worker reuses it across tasks."""
    return _Codec(vocabulary)


def _select_columns(batch: pa.RecordBatch, names: Sequence[str]) -> Columns:
    return {name: batch[name] for name in names}


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
