"""Executor-side logic for resolving discount code requests into reservations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import pandas as pd
from pyspark.sql.streaming.state import GroupState

_ROWS_PER_FRAME = 10_000


class Claim(NamedTuple):
    """A reservation, or a request represented as the reservation it would create.

    Timestamps are in microseconds. The field order defines the order in which claims are processed.
    """

    discount_id: int
    code: str
    reserved_at: int
    first_cart_id: int
    household_id: int
    released_at: int
    accepted_count: int
    refused_count: int


def resolve_reservations(claims: Iterable[tuple]) -> Iterator[Claim]:
    """Merge sorted claims into reservations.

    A claim from the household that holds the code extends the reservation and adds to its counts.
    """
    active = None
    for claim in map(Claim._make, claims):
        if (
            not active
            or claim[:2] != active[:2]
            or claim.reserved_at >= active.released_at
        ):
            if active:
                yield active
            active = claim
        elif claim.household_id == active.household_id:
            active = active._replace(
                released_at=claim.released_at,
                accepted_count=active.accepted_count + claim.accepted_count,
                refused_count=active.refused_count + claim.refused_count,
            )
        else:
            active = active._replace(refused_count=active.refused_count + 1)
    if active:
        yield active


def advance(code: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator:
    """Process a code's new requests or state timeout, and emit the expired reservations.

    The group state holds the active reservation and times out at its release time.
    """
    if not code[1]:
        return
    stored_claims = [(*code, *state.get)] if state.exists else []
    if state.hasTimedOut:
        state.remove()
        expired = stored_claims
    else:
        requests = pd.concat(frames).sort_values(["reserved_at", "first_cart_id"])
        *expired, active = resolve_reservations(
            chain(stored_claims, _iter_claims(requests))
        )
        state.update(tuple(active[2:]))
        state.setTimeoutTimestamp(
            max(active.released_at // 1000, state.getCurrentWatermarkMs(), 1)
        )
    if expired:
        yield pd.DataFrame(expired, columns=Claim._fields)


def replay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the reservations for a sorted partition, in chunks to bound memory usage."""
    for chunk in batched(
        resolve_reservations(chain.from_iterable(map(_iter_claims, frames))),
        _ROWS_PER_FRAME,
    ):
        yield pd.DataFrame(chunk, columns=Claim._fields)


def _iter_claims(frame: pd.DataFrame) -> Iterator[tuple]:
    return zip(*(frame[name] for name in Claim._fields))
