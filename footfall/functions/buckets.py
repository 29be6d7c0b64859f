"""Range buckets used to group sessions and users in reports."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Buckets:
    """Labelled buckets for one session measure, defined by inclusive upper bounds."""

    measure: str
    column: str
    bounded: tuple[tuple[str, int], ...]
    rest: str

    @property
    def labels(self) -> list[str]:
        """All labels, from the lowest bucket to the unbounded one."""
        return [label for label, _ in self.bounded] + [self.rest]

    def label(self) -> Column:
        """Return a session's bucket label, aliased as ``<measure>_bucket``."""
        cases = " ".join(
            f"WHEN {self.column} <= {upper} THEN '{label}'"
            for label, upper in self.bounded
        )
        return expr(f"CASE {cases} ELSE '{self.rest}' END AS {self.measure}_bucket")

    def reached(self) -> Column:
        """Return an array of all buckets up to and including the session's bucket.

        Each element is a struct with the fields ``measure``, ``bucket`` and ``previous``.
        """
        lower_bounds = [-1, *(upper for _, upper in self.bounded)]
        bucket_structs = [
            when(
                col(self.column) > lower,
                struct(
                    lit(self.measure).alias("measure"),
                    lit(label).alias("bucket"),
                    lit(previous).cast("string").alias("previous"),
                ),
            )
            for lower, (previous, label) in zip(
                lower_bounds, pairwise([None, *self.labels]), strict=True
            )
        ]
        return array_compact(array(*bucket_structs))


# Report labels and their upper bounds, in seconds (visits) and actions (steps). The labels only
# approximate the boundaries: "1s_3s" includes 0 and "30s_60s" starts at 31.
VISIT_BUCKETS = Buckets(
    measure="visit",
    column="visit_length",
    bounded=(
        ("1s_3s", 3),
        ("4s_6s", 6),
        ("7s_9s", 9),
        ("10s_30s", 30),
        ("30s_60s", 60),
        ("1m_3m", 180),
        ("3m_10m", 600),
        ("10m_30m", 1800),
    ),
    rest="30m",
)
STEP_BUCKETS = Buckets(
    measure="step",
    column="step_length",
    bounded=(("1_3", 3), ("4_6", 6), ("7_9", 9), ("10_30", 30), ("30_60", 60)),
    rest="60",
)

ALL_BUCKETS = [
    (buckets.measure, label)
    for buckets in (VISIT_BUCKETS, STEP_BUCKETS)
    for label in buckets.labels
]
BUCKET_COLUMNS = [f"{measure}_{label}" for measure, label in ALL_BUCKETS]


def fill_unknown(column: str) -> Column:
    """Replace nulls in a string column with ``unknown``."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def age_band() -> Column:
    """Bucket ``age`` by decade, e.g. ``20`` for ages 20 to 29."""
    return expr(f"coalesce(string(floor(age / 10) * 10), '{UNKNOWN}') AS age_band")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two counts, rounding half up to two decimal places; 0/0 returns 0.

    Integer arithmetic prevents floating-point error from rounding ties such as 29/200 down.
    """
    return expr(
        f"((200 * {numerator} + {denominator}) div (2 * greatest({denominator}, 1))) / 100"
    )
