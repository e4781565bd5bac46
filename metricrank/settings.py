"""Settings for a training run."""

from __future__ import annotations

import math
from dataclasses import dataclass

_MAX_COUNT = 2**31 - 1
_GRID_BITS = 24


class InvalidSettings(ValueError):
    """Raised when a setting is malformed or out of range, or the settings file cannot be read."""


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters, validated on construction.

    Attributes:
        rank: The embedding dimension.
        margin: How much farther from the user, in squared distance, negative items should be than
            the positive item.
        n_candidates: Negative candidates drawn per sample when searching for a margin violation.
        max_sq_norm: The maximum squared norm of a vector after a step.
        step_size: The AdaGrad learning rate.
        drop_rate: The dropout probability for each coordinate of a user-item difference.
        epochs: Number of epochs. Progress is evaluated between epochs.
        batches_per_epoch: Steps per epoch.
        n_strata: Users are stratified by id modulo this number, and strata are sampled equally.
        samples_per_stratum: Samples per stratum and batch. None gives about one per user.
        seed: The seed for all random draws.
        checkpoint_interval: The maximum number of batches between resumable checkpoints.
    """

    rank: int = 10
    margin: float = 1.0
    n_candidates: int = 20
    max_sq_norm: float = 1.0
    step_size: float = 0.05
    drop_rate: float = 0.05
    epochs: int = 2
    batches_per_epoch: int = 10
    n_strata: int = 32
    samples_per_stratum: int | None = None
    seed: int = 42
    checkpoint_interval: int = 5

    def __post_init__(self) -> None:
        count_fields = [
            "rank",
            "n_candidates",
            "batches_per_epoch",
            "n_strata",
            "checkpoint_interval",
        ]
        if self.samples_per_stratum is not None:
            count_fields.append("samples_per_stratum")
        for name in count_fields:
            self._require_integer(name, 1, _MAX_COUNT)
        self._require_integer("epochs", 0, _MAX_COUNT)
        self._require_integer("seed", -(2**63), 2**63 - 1)
        self._require(
            "max_sq_norm", 0 < self.max_sq_norm < math.inf, "positive and finite"
        )
        self._require("step_size", 0 < self.step_size < math.inf, "positive and finite")
        self._require("margin", 0 <= self.margin < math.inf, "finite and at least 0")
        self._require("drop_rate", 0 <= self.drop_rate <= 1, "from 0 to 1")

    @property
    def n_steps(self) -> int:
        """The total number of training steps."""
        return self.epochs * self.batches_per_epoch

    @property
    def gradient_grid(self) -> float:
        """The gradient quantization step, a power of two far smaller than the vector norms.

        Its multiples sum exactly in any order as long as the sum stays below 2^53 times the step,
        which is 2^29 at the default ``max_sq_norm``.
        """
        return 2.0 ** (
            math.floor(math.log2(min(1.0, self.max_sq_norm)) / 2) - _GRID_BITS
        )

    def stratum_samples(self, n_users: int) -> int:
        """Return the samples per stratum and batch for a training set with ``n_users`` users."""
        return self.samples_per_stratum or max(100, math.ceil(n_users / self.n_strata))

    def _require_integer(self, name: str, min_value: int, max_value: int) -> None:
        value = getattr(self, name)
        is_valid = isinstance(value, int) and min_value <= value <= max_value
        self._require(name, is_valid, f"an integer from {min_value} to {max_value}")

    def _require(self, name: str, is_valid: bool, expected: str) -> None:
        if not is_valid:
            raise InvalidSettings(
                f"{name} must be {expected}, not {getattr(self, name)!r}"
            )
