"""Exact similarity search over profile vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    octet_length,
    posexplode,
    sqrt,
    try_divide,
)
from pyspark.sql.types import BinaryType, StructType

from tillhouse.functions.vectors import (
    top_k_per_row,
    is_valid_vector,
    score_rank,
    to_unit_matrix,
)
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.tiles import TILE_ROWS, apply_broadcast_or_tiled

_QUESTION_BATCH_SIZE = 256

# Takes questions and profiles and returns a boolean mask of the eligible (question, profile) pairs.
CandidateFilter = Callable[[pa.Table, pa.Table], np.ndarray]


def find_top_matches(
    questions: pa.Table,
    profiles: pa.Table,
    count: int,
    output_cols: tuple[str, ...] = ("profile_id",),
    candidate_filter: CandidateFilter | None = None,
) -> pa.Table:
    """Find each question's most similar profiles of the same vector ``width``, within a single task.

    If several rows share a ``profile_id``, only the highest-scoring one can be returned.
    """
    profiles = profiles.sort_by([(name, "ascending") for name in output_cols])
    question_widths = np.asarray(questions["width"])
    profile_widths = np.asarray(profiles["width"])
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for width in np.intersect1d(question_widths, profile_widths):
        candidate_indices = np.flatnonzero(profile_widths == width)
        candidates = profiles.take(candidate_indices)
        candidate_matrix = to_unit_matrix(candidates["embedding"])
        profile_codes = np.asarray(
            candidates["profile_id"].combine_chunks().dictionary_encode().indices
        )
        question_indices = np.flatnonzero(question_widths == width)
        for start in range(0, len(question_indices), _QUESTION_BATCH_SIZE):
            batch_indices = question_indices[start : start + _QUESTION_BATCH_SIZE]
            question_rows = questions.take(batch_indices)
            scores = to_unit_matrix(question_rows["embedding"]) @ candidate_matrix.T
            if candidate_filter is not None:
                scores[~candidate_filter(question_rows, candidates)] = -np.inf
            rows, columns = top_k_per_row(
                _keep_best_score_per_profile(scores, profile_codes), count
            )
            matches.append(
                (batch_indices[rows], candidate_indices[columns], scores[rows, columns])
            )
    question_rows, profile_rows, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "question_id": questions["question_id"].take(question_rows),
            **{name: profiles[name].take(profile_rows) for name in output_cols},
            "score": scores,
        }
    )


def _keep_best_score_per_profile(
    scores: np.ndarray, profile_codes: np.ndarray
) -> np.ndarray:
    """Mask all but each profile's first maximum per row. Codes must be sorted and consecutive from 0."""
    group_starts = np.flatnonzero(np.diff(profile_codes, prepend=-1))
    if len(group_starts) == len(profile_codes):
        return scores
    is_best = (
        scores == np.maximum.reduceat(scores, group_starts, axis=1)[:, profile_codes]
    )
    columns = np.arange(len(profile_codes))
    best_columns = np.minimum.reduceat(
        np.where(is_best, columns, len(profile_codes)), group_starts, axis=1
    )
    return np.where(best_columns[:, profile_codes] == columns, scores, -np.inf)


def match_schema(
    questions: DataFrame,
    profiles: DataFrame,
    output_cols: tuple[str, ...] = ("profile_id",),
) -> StructType:
    """Return the output schema of ``find_top_matches``."""
    schema = StructType().add("question_id", questions.schema["question_id"].dataType)
    for name in output_cols:
        schema.add(name, profiles.schema[name].dataType)
    return schema.add("score", "double")


def cosine_top_k(
    questions: DataFrame,
    profiles: DataFrame,
    count: int = 10,
    output_cols: tuple[str, ...] = ("profile_id",),
    candidate_filter: CandidateFilter | None = None,
    max_broadcast_questions: int = TILE_ROWS,
    passage: str | None = None,
) -> DataFrame:
    """Return each question's top profiles by exact cosine similarity. Ties go to the lowest profile id.

    Small question sets are broadcast so profiles are scored without a shuffle. Larger sets are
    compared with the profiles in tiles. Either way, each task emits only its local top matches per
    question.

    If a profile has multiple rows, ``passage`` names the column that distinguishes them. The profile
    is then ranked by its highest-scoring row, whose passage is included in the output.
    """
    output_cols = (*output_cols, passage) if passage else output_cols
    questions = _filter_valid_vectors(questions)
    profiles = _filter_valid_vectors(profiles)
    matches = apply_broadcast_or_tiled(
        profiles,
        questions,
        "width",
        lambda profile_tile, question_tile: find_top_matches(
            question_tile, profile_tile, count, output_cols, candidate_filter
        ),
        match_schema(questions, profiles, output_cols),
        max_broadcast_questions,
    )
    by_score = score_rank("score").desc()
    if passage:
        matches = top_n_per_group(
            matches, ["question_id", "profile_id"], [by_score, passage], 1
        ).drop("place")
    return top_n_per_group(matches, "question_id", [by_score, "profile_id"], count)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a valid vector and add its ``width``. Binary-packed vectors are already validated."""
    if df.schema["embedding"].dataType == BinaryType():
        return df.withColumn(
            "width", (octet_length("embedding") / np.float32().itemsize).cast("int")
        )
    return df.filter(is_valid_vector("embedding")).withColumn(
        "width", F.size("embedding")
    )


def coherence(df: DataFrame, group_col: str) -> DataFrame:
    """Return the mean pairwise cosine similarity of each group's valid embeddings, or null if it has only one.

    The squared norm of a sum of n unit vectors is n plus the cosines of all ordered pairs, so no
    self-join is needed.
    """
    embedding = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(embedding, lit(0.0), lambda acc, x: acc + x * x))
    coordinates = df.withColumn("length", norm).select(
        group_col, "length", posexplode(embedding)
    )
    sums = coordinates.groupBy(group_col, "pos").agg(
        F.sum(expr("col / length")).alias("sum"), F.count("*").alias("size")
    )
    size = F.max("size")
    return sums.groupBy(group_col).agg(
        try_divide(F.sum(F.pow("sum", 2)) - size, size * (size - 1)).alias("coherence")
    )


def matches_requested_kind(questions: pa.Table, profiles: pa.Table) -> np.ndarray:
    """A ``CandidateFilter`` that accepts profiles of the question's ``kind``, or all if it is null."""
    kinds = pc.unique(profiles["kind"])
    profile_kinds = np.asarray(pc.index_in(profiles["kind"], kinds))
    question_kinds = np.asarray(pc.index_in(questions["kind"], kinds).fill_null(-1))
    return (question_kinds[:, None] == profile_kinds) | np.asarray(
        questions["kind"].is_null()
    )[:, None]
