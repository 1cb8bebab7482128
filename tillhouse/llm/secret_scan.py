"""Detects secrets using regex patterns and a token randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained
on labelled samples. A long token is reported if its log-likelihood ratio favours the random model.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.blocks import split_text_batches, with_columns
from tillhouse.llm.documents import (
    KEY,
    columns_with_text,
    sample_doc_ids,
    select_texts,
    sanitise_text,
    join_findings,
)
from tillhouse.runtime import materialize, get_shuffle_partition_count

# Patterns by secret kind, in order of precedence: credential assignments, cloud access keys, long
# hexadecimal strings, and candidate tokens to score with the Markov models.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
_MIN_ASSIGNED_CHARS = 8

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_ALPHABET_INDEX_TABLE = bytes.maketrans(
    _ALPHABET.encode(), bytes(range(len(_ALPHABET)))
)
# Interpolation weight of the character-class model in each transition probability. This stops
# words from languages missing from the training samples from being scored as random.
_CLASS_WEIGHT = 0.4
_WORDS_PER_DOCUMENT = 48

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_ratio": pa.float64(),
        }
    )
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, log_ratio: double>>"


@dataclass(frozen=True)
class SecretModel:
    log_ratios: np.ndarray
    """Log-likelihood ratios (random vs. identifier) in nats, indexed by character and next character."""
    min_log_ratio: float

    def log_ratio(self, token: str) -> float:
        char_indices = np.frombuffer(
            token.encode().translate(_ALPHABET_INDEX_TABLE), np.uint8
        )
        return float(self.log_ratios[char_indices[:-1], char_indices[1:]].sum())

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the secrets in each text as ``(kind, start, end, log_ratio)`` tuples."""
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, pattern in PATTERNS.items():
            # Prefilter with Arrow's matcher, which gives no positions but rules out most texts much faster.
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, pattern)
            ).tolist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    ratio = self.log_ratio(match[0]) if kind == "random" else None
                    if self._accepts(kind, match, ratio):
                        spans_by_row[row].append((kind, *match.span(), ratio))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _accepts(self, kind: str, match: re.Match, ratio: float | None) -> bool:
        if kind == "random":
            return ratio >= self.min_log_ratio and any(map(str.isalpha, match[0]))
        return kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_CHARS


def train_secret_model(samples: DataFrame, min_log_ratio: float = 9.0) -> SecretModel:
    """Fit both Markov models to strings in ``text``, labelled by ``is_random``.

    A token is reported if it is at least ``exp(min_log_ratio)`` times more likely under the random model.
    Samples containing nulls are ignored. If either label has no samples, the models report nothing.
    """
    positions = sequence(lit(1), length("text") - 1)
    transitions_df = samples.filter(col("is_random").isNotNull() & (length("text") > 1))
    transitions_df = transitions_df.select(
        "is_random", "text", explode(positions).alias("place")
    )
    bigram_counts_df = transitions_df.groupBy(
        "is_random", substring("text", col("place"), 2).alias("step")
    ).count()
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, bigram, count in bigram_counts_df.filter(
        translate("step", _ALPHABET, "") == ""
    ).collect():
        counts[
            int(is_random), _ALPHABET.index(bigram[0]), _ALPHABET.index(bigram[1])
        ] = count
    if not counts.any(axis=(1, 2)).all():
        return SecretModel(np.zeros_like(counts[0]), np.inf)
    return SecretModel(
        np.log(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        ),
        min_log_ratio,
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 1_000) -> DataFrame:
    """Generate labelled samples from at most ``max_documents`` documents of an unlabelled corpus.

    Ordinary identifiers are built from corpus words using common naming conventions. Random
    strings are hash digests in common key encodings (hex, base64 and base36).
    """
    sampled_df = select_texts(docs).join(
        sample_doc_ids(docs.select("doc_id").dropna().distinct(), max_documents),
        "doc_id",
    )
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"\b[a-z]{2,24}\b"), 0)
    )
    sampled_words = F.slice(
        sort_array(transform(words, _with_hash_sort_key)), 1, _WORDS_PER_DOCUMENT
    )["word"]
    # Materialise before filtering, or predicate pushdown would sample words from every document before the join.
    word_lists_df = materialize(
        sampled_df.select("doc_id", sampled_words.alias("words")).distinct(), "words"
    ).filter(size("words") >= 3)
    triples = transform(
        sequence(lit(1), size("words") - 2, lit(3)),
        lambda start: F.slice("words", start, 3),
    )
    triples_df = word_lists_df.repartition(
        get_shuffle_partition_count(docs.sparkSession)
    ).select(explode(triples).alias("words"))

    snake_case = array_join("words", "_")
    pascal_case = replace(initcap(array_join("words", " ")), lit(" "))
    numeric_suffix = pmod(F.hash("words"), lit(3_000)).cast("string")
    identifiers = array(
        array_join("words", ""),
        snake_case,
        upper(snake_case),
        pascal_case,
        concat(array_join("words", "/"), numeric_suffix),
        concat_ws("-", "words", numeric_suffix),
    )
    digest = sha2(snake_case, 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(
        conv(substring(digest, 1, 15), 16, 36), conv(substring(digest, 16, 15), 16, 36)
    )
    url_safe = translate(reverse(base64), "+/", "-_")
    random_strings = array(
        md5(snake_case), base64, url_safe, base36, lower(reverse(base36))
    )
    return triples_df.select(
        explode(identifiers).alias("text"), lit(False).alias("is_random")
    ).union(triples_df.select(explode(random_strings), lit(True)))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then by kind in ``PATTERNS`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points; ``random`` spans also
    have a ``log_ratio``. Spans of the same kind never overlap, but spans of different kinds may. An
    assignment's span includes the key name and is reported only if the value has at least eight
    characters. Null text has no spans, and rows with null or duplicate ids are scanned like any other.
    """
    return _scan_documents(docs, model).drop("checksum")


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace every span found by ``scan_secrets`` with ``placeholder`` and recompute ``n_chars``.

    Overlapping or adjacent spans share one placeholder. No rows are dropped, and null text stays null.
    """

    def redact_text(text: str | None, spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in spans or ():
            if span["start"] > cursor or not parts:
                parts += [text[cursor : span["start"]], placeholder]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if parts else None

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                redact_text(text.as_py(), text_spans.as_py())
                for text, text_spans in zip(texts, spans)
            ),
            pa.string(),
        )

    joined_df = join_findings(
        docs,
        materialize(
            _scan_documents(docs, model).filter(size("spans") > 0).distinct(), "secrets"
        ),
    )
    text_to_redact = when(isnotnull("found.spans"), sanitise_text("doc.text"))
    return joined_df.select(
        columns_with_text(
            docs, coalesce(redact(text_to_redact, "found.spans"), "doc.text")
        )
    )


def _scan_documents(docs: DataFrame, model: SecretModel) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield with_columns(
                batch.select(KEY),
                spans=pa.array(model.spans(batch["text"]), _SPANS_ARROW_TYPE),
            )

    return select_texts(docs).mapInArrow(
        scan_batches, f"doc_id long, checksum int, spans {_SPANS_SCHEMA}"
    )


def _with_hash_sort_key(word: Column) -> Column:
    return struct(xxhash64(word, "doc_id").alias("order"), word.alias("word"))


def _transition_probabilities(bigram_counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition probabilities from character bigram counts."""
    class_sizes = np.array([len(characters) for characters in _CHARACTER_CLASSES])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_transitions = membership.T @ bigram_counts @ membership + 1
    class_transitions = (
        membership
        @ (
            class_transitions
            / class_transitions.sum(axis=1, keepdims=True)
            / class_sizes
        )
        @ membership.T
    )
    smoothed = bigram_counts + len(_ALPHABET) * class_transitions
    return _CLASS_WEIGHT * class_transitions + (
        1 - _CLASS_WEIGHT
    ) * smoothed / smoothed.sum(axis=1, keepdims=True)
