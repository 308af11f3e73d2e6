"""Half-width multipliers of confidence intervals, from Student's t distribution."""

from __future__ import annotations

import math


def central_share(t: float, dof: int) -> float:
    """Probability that a t-distributed value lies between -t and t.

    For whole degrees of freedom this is a finite series in the angle atan(t / sqrt(dof)).
    """
    angle = math.atan(t / math.sqrt(dof))
    odd = dof % 2
    term = math.cos(angle) if odd else 1.0
    series = 0.0
    for power in range(odd, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series *= math.sin(angle)
    return (angle + series) * 2 / math.pi if odd else series


def two_sided_t(confidence: float, dof: int) -> float:
    """Multiplier of a two-sided ``confidence`` interval with whole degrees of freedom."""
    if not 0.0 < confidence < 1.0 or dof < 1 or dof != int(dof):
        raise ValueError("confidence must lie strictly between 0 and 1, and dof must be a positive whole number")
    dof = int(dof)
    low, high = 0.0, 1.0
    while central_share(high, dof) < confidence:
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if central_share(middle, dof) < confidence else (low, middle)
    return high
