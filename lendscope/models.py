"""Dataclasses for credit default models, whose margin is the sum of an intercept, linear terms and tree outputs."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

# Models are created manually, so their count does not scale with the data. This limit is only a sanity check.
MAX_MODELS = 10_000


@dataclass(frozen=True)
class Term:
    """A linear term that adds ``weight * (value - center)`` to the margin, or zero if the value is null."""

    feature: str
    center: float
    weight: float


@dataclass(frozen=True)
class Leaf:
    """A leaf node. ``cover`` is the number of training rows that reached it."""

    value: float
    cover: int


@dataclass(frozen=True)
class Fork:
    """A split node. Values below the threshold go left, others go right, and nulls follow ``missing_left``."""

    feature: str
    threshold: float
    missing_left: bool
    left: "Fork | Leaf"
    right: "Fork | Leaf"
    cover: int


@dataclass(frozen=True)
class StoredModel:
    """A credit default model. ``trees`` maps tree indices, in ascending order, to their root nodes."""

    model_id: int
    intercept: float
    terms: tuple[Term, ...]
    trees: Mapping[int, Fork | Leaf]

    @property
    def features(self) -> list[str]:
        """The sorted names of the features used by the model's linear terms and tree splits."""
        split_features = (
            split.feature
            for root in self.trees.values()
            for split in _iter_splits(root)
        )
        return sorted({*(term.feature for term in self.terms), *split_features})


def _iter_splits(node: Fork | Leaf) -> Iterator[Fork]:
    if isinstance(node, Fork):
        yield node
        yield from _iter_splits(node.left)
        yield from _iter_splits(node.right)
