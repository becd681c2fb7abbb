"""Online logistic mixing of bit predictions (Mahoney 2005), vectorised across texts.

All log-odds refer to the observed bit. Negating all inputs negates the output, so the probabilities of a bit's two
values still sum to 1, and the bit values themselves are never needed.
"""

from dataclasses import dataclass

import numpy as np

from queuetide.llm.bit_contexts import (
    MAX_WORD_DEPTH,
    NUM_PREDICTORS,
    STEPS_PER_UNIT,
    BlockStep,
)
from queuetide.llm.stored_odds import Odds, lookup_odds

# The weight set is selected by the byte's position in its word (1, 2-3, 4-6, or later) and the bit's position in
# its byte.
NUM_GATES = 4
_GATE_AT_DEPTH = np.digitize(np.arange(MAX_WORD_DEPTH + 1), [1, 3, 6])
_GATE_ONE_HOT_AT_DEPTH = np.eye(NUM_GATES, dtype=np.float32)[_GATE_AT_DEPTH]

# An adaptive probability map refines the mixed log-odds. It is linear between these knots and constant beyond the last.
KNOTS = np.array([1, 3, 12], np.float32)

MAP_LEARNING_RATE = 0.05
MAX_UPDATE = 0.1
MAX_LOG_ODDS = 20


@dataclass
class Mixer:
    """Mixer state for parallel lanes: gated ``weights`` and adaptive map ``slopes``, both indexed by lane on axis 0."""

    weights: np.ndarray
    slopes: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a single-lane mixer that averages its inputs and applies no refinement."""
        weights = np.full(
            (1, NUM_GATES, NUM_PREDICTORS, 8), 1 / NUM_PREDICTORS, np.float32
        )
        return cls(weights, np.array([KNOTS == KNOTS[-1]], np.float32))

    def spread(self, n_lanes: int) -> "Mixer":
        """Return a mixer with ``n_lanes`` lanes, each initialised to the mean of the current lanes."""
        means = (
            params.mean(axis=0, keepdims=True) for params in (self.weights, self.slopes)
        )
        return Mixer(*(np.repeat(mean, n_lanes, axis=0) for mean in means))

    def advance(self, table: Odds, step: BlockStep, learning_rate: float) -> np.ndarray:
        """Run :meth:`learn` on a block and return each lane's log loss in nats."""
        return np.log1p(self.learn(table, step, learning_rate)).sum(axis=(1, 2))

    def learn(self, table: Odds, step: BlockStep, learning_rate: float) -> np.ndarray:
        """Train on a block and return the odds against each bit, as predicted before the update. Drop finished lanes."""
        n_lanes = len(step.live)
        self.weights, self.slopes = self.weights[:n_lanes], self.slopes[:n_lanes]

        inputs = lookup_odds(table, step).astype(np.float32)
        by_predictor = (
            (self.weights / STEPS_PER_UNIT)
            .transpose(2, 0, 1, 3)
            .reshape(NUM_PREDICTORS, -1, 8)
        )
        gated = by_predictor.take(
            _GATE_AT_DEPTH.take(step.depths) + NUM_GATES * np.arange(n_lanes)[:, None],
            axis=1,
        )
        logits = np.einsum(
            "pi,pi->i",
            gated.reshape(NUM_PREDICTORS, -1),
            inputs.reshape(NUM_PREDICTORS, -1),
        )

        ramps = np.empty((len(KNOTS), len(logits)), np.float32)
        for ramp, knot in zip(ramps, KNOTS):
            logits.clip(-knot, knot, out=ramp)
        ramps = ramps.reshape(len(KNOTS), n_lanes, -1).transpose(1, 0, 2)
        odds_against = (-self.slopes[:, None] @ ramps).reshape(n_lanes, -1, 8)
        np.exp(
            odds_against.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=odds_against),
            out=odds_against,
        )
        odds_against[~step.live] = 0

        errors = odds_against / (1 + odds_against)
        inputs *= errors
        gate_gradients = (
            _GATE_ONE_HOT_AT_DEPTH.take(step.depths, axis=0).transpose(0, 2, 1) @ inputs
        )
        self.weights += _clip_update(
            learning_rate / STEPS_PER_UNIT * gate_gradients.transpose(1, 2, 0, 3)
        )
        self.slopes += _clip_update(
            learning_rate
            * MAP_LEARNING_RATE
            * (ramps @ errors.reshape(n_lanes, -1, 1))[:, :, 0]
        )
        return odds_against


def _clip_update(update: np.ndarray) -> np.ndarray:
    return update.clip(-MAX_UPDATE, MAX_UPDATE)
