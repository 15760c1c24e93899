"""Floating-point and hashing helpers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A bound relaxed by this tolerance still holds after ``round9``.
ROUNDING_TOLERANCE = 1e-8

_ROUNDING_SCALE = 1e9
# Doubles at or above this magnitude lack the precision for a ninth decimal place.
_MAX_ROUNDABLE_VALUE = 2.0**53 / _ROUNDING_SCALE

_HASH_SEED = 42
_HASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def round9(value: Column | str) -> Column:
    """Round half away from zero to 9 decimal places.

    Sums are compared at this precision so that summation order cannot affect tie-breaking.
    Plain arithmetic is used because ``F.round`` allocates a BigDecimal for every value.
    """
    value = as_column(value)
    magnitude = F.abs(value)
    rounded = (
        F.signum(value) * F.floor(magnitude * _ROUNDING_SCALE + 0.5) / _ROUNDING_SCALE
    )
    return F.when(
        magnitude < _MAX_ROUNDABLE_VALUE, normalize_negative_zero(rounded)
    ).otherwise(value)


def round9_numpy(values: np.ndarray) -> np.ndarray:
    """Round a NumPy array on an executor, with results bit-identical to ``round9``."""
    magnitude = np.minimum(np.abs(values), _MAX_ROUNDABLE_VALUE)
    rounded = (
        np.sign(values) * np.floor(magnitude * _ROUNDING_SCALE + 0.5) / _ROUNDING_SCALE
    )
    return np.where(magnitude < _MAX_ROUNDABLE_VALUE, rounded + 0.0, values)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0


def salt_bucket_count(row_count: Column | str, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets needed for about ``rows_per_bucket`` rows in each."""
    return F.ceil(as_column(row_count) / rows_per_bucket).cast("int")


def salt_bucket_id(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic salt bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def xxhash64_by_position(ids: np.ndarray, num_positions: int) -> np.ndarray:
    """Compute ``F.xxhash64(id, F.lit(position))`` in NumPy, adding a trailing position axis."""
    prime1, prime2, prime3, prime4, prime5 = _HASH_PRIMES

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    def avalanche(values: np.ndarray) -> np.ndarray:
        values = (values ^ values >> 33) * prime2
        values = (values ^ values >> 29) * prime3
        return values ^ values >> 32

    state = (_HASH_SEED + prime5 + 8) ^ rotate_left(
        ids.view(np.uint64) * prime2, 31
    ) * prime1
    seeds = avalanche(rotate_left(state, 27) * prime1 + prime4)
    state = (seeds[..., None] + prime5 + 4) ^ np.arange(
        num_positions, dtype=np.uint64
    ) * prime1
    return avalanche(rotate_left(state, 23) * prime2 + prime3).view(np.int64)


def distinct_products(left: Column, right: Column) -> Column:
    """Return the distinct products ``x * y`` for all ``x`` in ``left`` and ``y`` in ``right``."""
    outer_product = F.transform(
        left, lambda x: F.transform(right, lambda y: normalize_negative_zero(x * y))
    )
    return F.array_distinct(F.flatten(outer_product))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return array_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def l2_norm(values: Column | str) -> Column:
    """Compute the Euclidean (L2) norm of an array."""
    return F.sqrt(dot_product(values, values))
