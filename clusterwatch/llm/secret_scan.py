"""Secret scanning with a trigram inverted index.

Every rule is a regular expression.  From its parse tree comes a Boolean query
over trigrams that any match must contain (``password|token`` needs ``pas`` and
``ass`` ..., or ``tok`` and ``oke`` ...).  Each batch of documents is a segment
with its own posting lists for the trigrams the rules ask for; a rule's postings
are intersected and united, and only the candidates run the expression.  A rule
without a mandatory trigram, such as a run of hex digits, scans every document.

No shuffle is needed: a document's findings depend on that document alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as node
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts when its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Credentials assigned to a name, cloud access ids, and long hex keys.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Tokens that their issuers give a fixed prefix, and private keys.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + PREFIX_RULES

# A query is a trigram, ("and", queries), ("or", queries), or None when any text may match.
Query = str | tuple | None


def trigram_query(rule: Rule) -> Query:
    """The Boolean trigram query that the lower-cased text of every match satisfies."""
    return _sequence(parser.parse(rule.pattern))


def _sequence(items: Iterable) -> Query:
    parts, literal = [], ""

    def end_literal() -> None:
        parts.extend(literal[i:i + 3] for i in range(len(literal) - 2))

    for kind, value in items:
        if kind is node.LITERAL:
            literal += chr(value).lower()
            continue
        end_literal()
        literal = ""
        if kind is node.SUBPATTERN:
            parts.append(_sequence(value[3]))
        elif kind is node.BRANCH:
            options = [_sequence(option) for option in value[1]]
            parts.append(None if None in options else ("or", options))
        elif kind is node.MAX_REPEAT and value[0] > 0:
            parts.append(_sequence(value[2]))
    end_literal()
    parts = [part for part in parts if part is not None]
    return ("and", parts) if parts else None


def _trigrams(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _candidates(query: Query, postings: dict[str, set[int]], everything: set[int]) -> set[int]:
    if query is None:
        return everything
    if isinstance(query, str):
        return postings[query]
    found = [_candidates(part, postings, everything) for part in query[1]]
    return set.intersection(*found) if query[0] == "and" else set.union(*found)


def find_spans(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """Per text, the (start, end, kind) of every finding, by start and then by the rules' order."""
    queries = [trigram_query(rule) for rule in rules]
    lowered = [text.lower() for text in texts]
    postings = {gram: {i for i, text in enumerate(lowered) if gram in text}
                for gram in set().union(*map(_trigrams, queries))}
    everything = set(range(len(texts)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        expression = rule.compiled()
        for i in _candidates(query, postings, everything):
            for match in expression.finditer(texts[i]):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[i].append((match.start(), order, match.end()))
    return [[(start, end, rules[order].kind) for start, order, end in sorted(spans)] for spans in found]


SPANS = "array<struct<start:int,end:int,kind:string>>"
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: its id and ``secrets``, the spans found in its whole text.

    Offsets count code points, the end is exclusive.  A null text counts as
    empty; repeated rows each give a row; other columns of ``docs`` are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = find_spans([text or "" for text in batch.column(1).to_pylist()], rules)
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS_ARROW)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets {SPANS}"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each stretch of secrets in the text replaced by ``[SECRET]``; all else, nulls too, stays as it is."""
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            spans = find_spans([text or "" for text in texts], rules)
            cleaned = [redact(text, row) if row else text for text, row in zip(texts, spans, strict=True)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(cleaned, batch.schema.field(place).type))

    return docs.mapInArrow(clean, docs.schema)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every stretch covered by ``spans`` (sorted by start) replaced by ``[SECRET]``."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
