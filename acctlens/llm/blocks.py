"""Compare all members of groups of any size, a bounded block against a block at a time."""

from __future__ import annotations

import numpy as np


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each one reaches over the links of a symmetric matrix."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        front = np.array([first])
        while len(front):
            reached = linked[front].any(axis=0) & (root < 0)
            root[reached] = first
            front = np.flatnonzero(reached)
    return root
