"""Count the tokens of documents without running a tokenizer over most of the text.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each by
itself, so a text's token count is the sum of its pre-tokens' counts. The
pre-tokens that are frequent in the corpus go to all workers in a compact table
of their token counts. A worker encodes any other pre-token once and remembers
it. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The byte-level BPE rule for cutting a text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

TABLE_ROWS = 50_000
CACHE_ROWS = 400_000
_PIECE = 1 << 20


def _plain(model: str) -> bool:
    """Whether the tokenizer is byte-level BPE that changes nothing before or between pre-tokens."""
    told = json.loads(model)
    step = told.get("pre_tokenizer") or {}
    return (
        told["model"]["type"] == "BPE"
        and told.get("normalizer") is None
        and step.get("type") == "ByteLevel"
        and not step.get("add_prefix_space")
        and step.get("use_regex", True)
    )


_FIND = regex.compile(PRE_TOKENS).findall
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")


def _pre_tokens(text: str) -> Iterator[str]:
    """The pre-tokens of a text; a long one is cut first where a single space begins a pre-token."""
    at = 0
    while len(text) - at > _PIECE and (cut := _SAFE_CUT.search(text, at + _PIECE)):
        yield from _FIND(text, at, cut.start())
        at = cut.start()
    yield from _FIND(text, at)


def frequent_pre_tokens(docs: DataFrame, rows: int = TABLE_ROWS) -> list[str]:
    """The most frequent pre-tokens of all texts, up to ``rows``.

    Each task counts its share and sends its ``rows`` most frequent ones only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_pre_tokens(text.as_py() or ""))
            if len(counts) > 8 * rows:
                counts = Counter(dict(counts.most_common(4 * rows)))
        found = counts.most_common(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["token", "n"]
        )

    counts = docs.select("text").mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return [r["token"] for r in counts.orderBy(F.desc("n"), "token").limit(rows).select("token").collect()]


class _Counter:
    """Counts tokens in one worker, with the shared table and a bounded cache of its own."""

    def __init__(self, model: str, table: dict[str, int]) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t["content"] for t in json.loads(model).get("added_tokens", [])]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.plain = _plain(model)
        self.table = table
        self.cache: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: pa.Array) -> list[int]:
        """Token counts of a batch; what neither table nor cache knows is encoded once, together."""
        if len(self.cache) > CACHE_ROWS:
            self.cache.clear()
        table, cache, totals, unknown = self.table, self.cache, [], []
        for text in texts:
            text = text.as_py() or ""
            # Texts that hold an added token's string are cut around it first: rare, so left to the tokenizer.
            if not self.plain or (self.added and self.added.search(text)):
                totals.append(self.lengths([text])[0])
                continue
            total = 0
            for token in _pre_tokens(text):
                n = table.get(token) or cache.get(token)
                if n:
                    total += n
                else:
                    unknown.append((len(totals), token))
            totals.append(total)
        new = list({token for _, token in unknown})
        cache.update(zip(new, self.lengths(new)))
        for place, token in unknown:
            totals[place] += cache[token]
        return totals


_KEPT: list[tuple[object, _Counter]] = []


def _counter(shared: tuple[str, dict[str, int]]) -> _Counter:
    """This worker's counter, kept from task to task while they share a table."""
    if not _KEPT or _KEPT[0][0] is not shared:
        _KEPT[:] = [(shared, _Counter(*shared))]
    return _KEPT[0][1]


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512, table_rows: int = TABLE_ROWS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every row.

    ``docs``: ``doc_id`` and ``text``; other columns are not read; a null text is
    empty and has no tokens. ``tokenizer_json``: content of a ``tokenizers`` file.
    Counts are those of the tokenizer itself without special tokens around the
    text, truncation or padding; strings of its added tokens inside a text are one
    token each. Tokenizers that are not plain byte-level BPE encode whole texts.
    """
    context = docs.sparkSession.sparkContext
    table: dict[str, int] = {}
    if _plain(tokenizer_json):
        frequent = frequent_pre_tokens(docs, table_rows)
        table = dict(zip(frequent, _Counter(tokenizer_json, {}).lengths(frequent)))
    shared = context.broadcast((tokenizer_json, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = pa.array(counter.counts(batch.column(2)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], counts], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", size, "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
