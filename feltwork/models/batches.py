"""Batch inference support for loaded models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

Input = TypeVar("Input")
Output = TypeVar("Output")


@dataclass(frozen=True)
class BatchModel(Generic[Input, Output]):
    """A chat client or detector whose ``many`` takes a batch of inputs and returns one result per input, in order."""

    many: Callable[[Sequence[Input]], Sequence[Output]]

    def __call__(self, item: Input) -> Output:
        return self.many([item])[0]


def supports_batching(model: Callable) -> bool:
    """Return whether a loaded model is a ``BatchModel`` or defines its own ``many``."""
    return hasattr(model, "many")


def predict_all(
    model: Callable[[Input], Output], inputs: Sequence[Input]
) -> list[Output]:
    """Return one prediction per input, using a single batch call if supported and one call per input otherwise."""
    results = list(
        model.many(inputs) if supports_batching(model) else map(model, inputs)
    )
    if len(results) != len(inputs):
        raise ValueError(
            f"the model gave {len(results)} results for {len(inputs)} inputs"
        )
    return results
