"""Matching criteria and partitioning settings for the similarity join."""

from dataclasses import dataclass


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard self-join.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent` percent. The other fields affect only the execution plan, never the result:

    - `subset_size`: number of rare shingles in each signature of a small set.
    - `boundary`: maximum number of rare shingles in a small set. Chosen by cost by default.
    - `block_bytes`: bytes of text that a task shingles at a time.
    - `cell_shingles`: approximate number of shingles per cell; a comparison holds two cells' worth in memory.
    """

    shingle_words: int = 5
    min_percent: int = 80
    subset_size: int = 2
    boundary: int | None = None
    block_bytes: int = 8 << 20
    cell_shingles: int = 1 << 18

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.subset_size < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and subset_size must be positive, and min_percent from 1 to 100"
            )
