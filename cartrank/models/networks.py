"""Two ID-only networks that map customer and item embeddings to logits."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Network(Protocol):
    """A model that learns ``row_width`` parameters per customer and per item, plus shared named weights."""

    row_width: int

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        """Initialize all weights except the embeddings."""

    def gradients(
        self,
        weights: Weights,
        rows: Weights,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        """Compute mini-batch log-loss gradients for each weight and the 'customer' and 'item' embedding ``rows``."""

    def vectors(self, weights: Weights, side: str, rows: np.ndarray) -> np.ndarray:
        """Map one side's embedding rows to vectors whose customer-item dot product is the logit."""


def _with_bias(side: str, bias: np.ndarray, weights: Weights) -> np.ndarray:
    """Build two columns whose customer-item dot product is the intercept plus both bias terms."""
    ones = np.ones_like(bias)
    return np.column_stack(
        [bias, ones] if side == "customer" else [ones, bias + weights["constant"]]
    )


@dataclass(frozen=True)
class TwoTower:
    """Two-tower network with one ReLU hidden layer per tower and a single logistic unit over both outputs.

    That unit is linear, so the logit is a customer term plus an item term and all customers get the same
    item ranking. Use ``FactorInteraction`` for personalized recommendations.
    """

    row_width: int
    hidden_units: int = 64
    dropout: float = 0.2

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        embed_dim = self.row_width
        hidden_dim = self.hidden_units
        weights = {"constant": np.zeros(1)}
        for side in ("customer", "item"):
            weights |= {
                f"{side}_in": rng.normal(
                    0, (2 / embed_dim) ** 0.5, (embed_dim, hidden_dim)
                ),
                f"{side}_in_bias": np.zeros(hidden_dim),
                f"{side}_out": rng.normal(0, hidden_dim**-0.5, (hidden_dim, embed_dim)),
                f"{side}_out_bias": np.zeros(embed_dim),
                f"{side}_head": rng.normal(0, (2 * embed_dim) ** -0.5, embed_dim),
            }
        return weights

    def gradients(
        self,
        weights: Weights,
        rows: Weights,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        hidden, dropout_scale = {}, 1 / (1 - self.dropout)
        for side in rows:
            hidden[side] = self._hidden(weights, side, rows[side])
            hidden[side] *= rng.random(hidden[side].shape, np.float32) >= self.dropout
            hidden[side] *= dropout_scale
        logits = weights["constant"] + sum(
            self._term(weights, side, hidden[side]) for side in rows
        )
        error = (sigmoid(logits) - labels) / len(labels)

        gradients = {"constant": error.sum(keepdims=True)}
        for side in rows:
            w_out = weights[f"{side}_out"]
            w_head = weights[f"{side}_head"]
            projection_grad = error @ hidden[side]
            hidden_grad = np.einsum("i,j->ij", error, w_out @ w_head * dropout_scale)
            hidden_grad *= hidden[side] > 0
            gradients |= {
                f"{side}_head": projection_grad @ w_out
                + error.sum() * weights[f"{side}_out_bias"],
                f"{side}_out": np.outer(projection_grad, w_head),
                f"{side}_out_bias": error.sum() * w_head,
                f"{side}_in": rows[side].T @ hidden_grad,
                f"{side}_in_bias": hidden_grad.sum(axis=0),
                side: hidden_grad @ weights[f"{side}_in"].T,
            }
        return gradients

    def vectors(self, weights: Weights, side: str, rows: np.ndarray) -> np.ndarray:
        return _with_bias(
            side, self._term(weights, side, self._hidden(weights, side, rows)), weights
        )

    @staticmethod
    def _hidden(weights: Weights, side: str, rows: np.ndarray) -> np.ndarray:
        hidden = rows @ weights[f"{side}_in"]
        hidden += weights[f"{side}_in_bias"]
        # np.maximum is several times faster with an array operand than with a scalar.
        return np.maximum(hidden, np.zeros_like(hidden), out=hidden)

    @staticmethod
    def _term(weights: Weights, side: str, hidden: np.ndarray) -> np.ndarray:
        """Compute one tower's logit term. The output layer and head are both linear, so they are multiplied first."""
        w_head = weights[f"{side}_head"]
        return (
            hidden @ (weights[f"{side}_out"] @ w_head)
            + weights[f"{side}_out_bias"] @ w_head
        )


@dataclass(frozen=True)
class FactorInteraction:
    """Logistic matrix factorization: logit = intercept + customer bias + item bias + embedding dot product.

    Each row holds an embedding followed by its bias. ``penalty`` is the L2 regularization strength, applied to an
    embedding once per pair it occurs in.
    """

    embedding_width: int
    penalty: float = 0.02

    @property
    def row_width(self) -> int:
        return self.embedding_width + 1

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        return {"constant": np.zeros(1)}

    def gradients(
        self,
        weights: Weights,
        rows: Weights,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        logits = np.einsum(
            "ij,ij->i", *(self.vectors(weights, side, rows[side]) for side in rows)
        )
        error = (sigmoid(logits) - labels)[:, None]
        gradients = {"constant": error.mean(axis=0)}
        for side, other_side in (("customer", "item"), ("item", "customer")):
            embedding_grad = (
                error * rows[other_side][:, :-1] + self.penalty * rows[side][:, :-1]
            )
            gradients[side] = np.hstack([embedding_grad, error]) / len(labels)
        return gradients

    def vectors(self, weights: Weights, side: str, rows: np.ndarray) -> np.ndarray:
        return np.hstack([rows[:, :-1], _with_bias(side, rows[:, -1], weights)])
