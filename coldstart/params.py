"""Run parameters of the recommender and their defaults."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Every knob of training and scoring.

    Defaults: 80 content and 100 taste clusters, nine update rounds from a one-fifth seed sample, both ratios
    1.05 and a liking threshold of 0.2. ``metric`` picks the taste-side distance: ``cosine`` (the default) or
    ``squared_product``, which sums squared element products (see ``coldstart.functions.vectors``).
    """

    k_content: int = 80
    k_taste: int = 100
    updates: int = 9
    seed_fraction: float = 0.2
    match_ratio: float = 1.05
    link_ratio: float = 1.05
    min_score: float = 0.2
    n_features: int = 1852
    rank: int = 10
    metric: str = "cosine"
    seed: int = 42
    reseed: bool = True
    # Distances closer than this are ties; thresholds get the same slack.
    tolerance: float = 1e-9
    # Largest number of rows a computed side table may have and still be broadcast.
    broadcast_rows: int = 2_000_000
    # Hot-key split factor for joins whose small side is too large to broadcast.
    salt_buckets: int = 64

    def replace(self, **changes) -> "Params":
        return dataclasses.replace(self, **changes)


DEFAULT = Params()
