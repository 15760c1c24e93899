"""Nightly job that combines all feedback sources, then fits, validates and publishes a model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from nearshelf.jobs.erasure import ErasureError, erased_users
from nearshelf.model import fit
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.preferences import (
    current_scores,
    is_valid_change,
    interactions_to_upserts,
)
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.snapshots import SnapshotStore
from nearshelf.sources.text import bad_lines, good_lines, parse_lines

# The shop's input tables for ``release_model``, in argument order.
RELEASE_INPUTS = (
    "interactions",
    "interaction_lines",
    "preference_changes",
    "user_accounts",
)


def release_model(
    interactions: DataFrame,
    raw_lines: DataFrame,
    changes: DataFrame,
    accounts: DataFrame,
    base_path: str,
    params: ModelParams = DEFAULT_PARAMS,
) -> int:
    """Fit a model on current user scores and publish it as the next version in ``base_path``.

    Valid ``raw_lines`` are added to ``interactions`` with their arrival time as the event time, and
    valid ``changes`` are applied to the result. Users who requested erasure are excluded. The
    version also contains the ``bad_lines`` and ``invalid_changes`` tables. It becomes visible to
    ``load_model`` only once it is fully written and verified to have no list for an erased user;
    until then the previous release is served.
    """
    parsed = parse_lines(raw_lines)
    erased = erased_users(accounts)
    ingested = good_lines(parsed).withColumnRenamed("arrived_at", "occurred_at")
    upserts = interactions_to_upserts(
        interactions.unionByName(ingested, allowMissingColumns=True), latest_only=False
    )
    valid_changes = changes.filter(is_valid_change()).select(*upserts.columns)
    scores = current_scores(upserts.unionByName(valid_changes))
    model = fit(_exclude_users(scores, erased), params)
    with SnapshotStore(interactions.sparkSession, base_path).new_version(
        params=asdict(params)
    ) as txn:
        malformed = _exclude_users(bad_lines(parsed), erased)
        txn.write("bad_lines", malformed.select(*raw_lines.columns, "problem"))
        txn.write(
            "invalid_changes",
            _exclude_users(changes.filter(~is_valid_change()), erased),
        )
        txn.write("item_lists", model.item_lists)
        user_lists = txn.write("user_lists", model.user_lists)
        if not user_lists.join(erased, "user_id", "semi").isEmpty():
            raise ErasureError(
                f"An erased user has a list, so nothing is published in {base_path}"
            )
    return txn.version


def _exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return lookup_join(df, users, ["user_id"], "anti")
