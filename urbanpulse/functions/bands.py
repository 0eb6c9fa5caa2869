"""Threshold bands: grades, levels, flow states and marker sizes.

Each band is a ``when`` chain evaluated top to bottom.  The bounds are the
published ones for each measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM10 and PM2.5 grades: upper bounds (inclusive) of GOOD, NORMAL and BAD.
PM10_BOUNDS = (30, 80, 150)
PM25_BOUNDS = (15, 35, 75)
AIR_GRADES = ("GOOD", "NORMAL", "BAD", "VERY_BAD")

# Rain in ten minutes: none at 0, light up to 1 mm, moderate up to 5 mm, heavy above.
RAIN_LEVELS = (
    ("none", "강우없음"),
    ("light", "약한비"),
    ("moderate", "보통비"),
    ("heavy", "강한비"),
)

# Road speed in km/h: lower bounds of SMOOTH and NORMAL; below is CONGESTED.
SMOOTH_SPEED, NORMAL_SPEED = 40, 20
FLOW_BY_SCORE = {1: "SMOOTH", 2: "NORMAL", 3: "CONGESTED"}

# Car park capacity: lower bounds of the size classes and their marker sizes.
PARKING_SIZES = ((300, "XL", 30), (150, "L", 24), (50, "M", 16))
PARKING_SMALLEST = ("S", 10)


def air_grade(value: Column, bounds: tuple[int, int, int], null_grade: str | None) -> Column:
    """Grade a reading; ``null_grade`` is what a missing reading gets."""
    good, normal, bad = bounds
    graded = (
        F.when(value <= good, AIR_GRADES[0])
        .when(value <= normal, AIR_GRADES[1])
        .when(value <= bad, AIR_GRADES[2])
        .otherwise(AIR_GRADES[3])
    )
    return F.when(value.isNull(), F.lit(null_grade)).otherwise(graded)


def rain_level(amount: Column, korean: bool = False) -> Column:
    """Level of a ten-minute amount; a negative amount has no level."""
    i = 1 if korean else 0
    return (
        F.when(amount.isNull() | (amount == 0), RAIN_LEVELS[0][i])
        .when((amount > 0) & (amount <= 1), RAIN_LEVELS[1][i])
        .when((amount > 1) & (amount <= 5), RAIN_LEVELS[2][i])
        .when(amount > 5, RAIN_LEVELS[3][i])
    )


def congestion_score(speed: Column) -> Column:
    return F.when(speed >= SMOOTH_SPEED, 1).when(speed >= NORMAL_SPEED, 2).otherwise(3)


def flow_status(score: Column) -> Column:
    chain = None
    for s, label in sorted(FLOW_BY_SCORE.items()):
        chain = F.when(score == s, label) if chain is None else chain.when(score == s, label)
    return chain


def parking_size(capacity: Column) -> tuple[Column, Column]:
    """(size class, marker size) for a capacity."""
    size = marker = None
    for bound, label, px in PARKING_SIZES:
        cond = capacity >= bound
        size = F.when(cond, label) if size is None else size.when(cond, label)
        marker = F.when(cond, px) if marker is None else marker.when(cond, px)
    return size.otherwise(PARKING_SMALLEST[0]), marker.otherwise(PARKING_SMALLEST[1])
