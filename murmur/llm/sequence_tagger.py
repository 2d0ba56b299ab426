"""A character tagger: bidirectional LSTM with conditional-random-field transitions, in numpy."""

from __future__ import annotations

import numpy as np

ALPHABET = 129


def codes(text: str, length: int) -> np.ndarray:
    """ASCII codes of ``text``, 128 for other characters, filled up with zeros."""
    row = np.zeros(length, np.int16)
    row[: len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), ALPHABET - 1)
    return row


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """Scores every tag at every character. The leading axis 2 of a weight is the reading direction."""

    def __init__(self, tags: int, hidden: int = 24, embedded: int = 12, seed: int = 0) -> None:
        draw = np.random.default_rng(seed).standard_normal
        self.hidden, self.tags = hidden, tags
        self.w = {
            "embed": 0.3 * draw((ALPHABET, embedded)),
            "input": draw((2, embedded, 4 * hidden)) / np.sqrt(embedded),
            "state": draw((2, hidden, 4 * hidden)) / np.sqrt(hidden),
            "bias": np.zeros((2, 1, 4 * hidden)),
            "output": draw((2 * hidden, tags)) / np.sqrt(2 * hidden),
            "tag": np.zeros(tags),
            "transition": np.zeros((tags, tags)),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}
        self.w["bias"][..., hidden : 2 * hidden] = 1  # remember at first

    def read(self, chars: np.ndarray) -> tuple[np.ndarray, dict]:
        """Tag scores of each character, and what ``gradients`` needs of the way there."""
        w, n = self.w, self.hidden
        embedded = w["embed"][chars]
        both = np.stack([embedded, embedded[:, ::-1]])
        drive = both @ w["input"][:, None] + w["bias"][:, None]
        h = c = np.zeros((2, len(chars), n), np.float32)
        steps = []
        for t in range(chars.shape[1]):
            z = drive[:, :, t] + h @ w["state"]
            gates, new = sigmoid(z[..., : 3 * n]), np.tanh(z[..., 3 * n :])
            before = (h, c)
            c = gates[..., n : 2 * n] * c + gates[..., :n] * new
            squashed = np.tanh(c)
            h = gates[..., 2 * n :] * squashed
            steps.append((*before, gates, new, squashed, h))
        states = np.stack([s[-1] for s in steps], axis=2)
        joined = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        return joined @ w["output"] + w["tag"], {"both": both, "steps": steps, "joined": joined, "chars": chars}

    def field_gradients(self, scores: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood of ``truth`` by tag scores and transitions."""
        move, length = self.w["transition"], scores.shape[1]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + log_sum(ahead[:, t - 1, :, None] + move, 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)[:, None]
        known = np.eye(self.tags, dtype=np.float32)[truth]
        pairs = ahead[:, :-1, :, None] + move + (scores[:, 1:] + back[:, 1:])[:, :, None]
        expected = np.exp(pairs - total[:, :, None, None]).sum(axis=(0, 1))
        observed = np.einsum("bti,btj->ij", known[:, :-1], known[:, 1:])
        return np.exp(ahead + back - total[:, :, None]) - known, expected - observed

    def gradients(self, chars: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.w, self.hidden
        scores, seen = self.read(chars)
        by_score, by_move = self.field_gradients(scores, truth)
        by_joined = by_score @ w["output"].T
        by_states = np.stack([by_joined[..., :n], by_joined[:, ::-1, n:]])
        by_drive = np.empty((*seen["both"].shape[:3], 4 * n), np.float32)
        by_state_weight = np.zeros_like(w["state"])
        dh = dc = np.zeros_like(seen["steps"][0][0])
        for t in range(chars.shape[1] - 1, -1, -1):
            h, c, gates, new, squashed, _ = seen["steps"][t]
            take, keep, show = gates[..., :n], gates[..., n : 2 * n], gates[..., 2 * n :]
            dh = dh + by_states[:, :, t]
            dc = dc + dh * show * (1 - squashed**2)
            by_gates = np.concatenate([dc * new, dc * c, dh * squashed], axis=2) * gates * (1 - gates)
            dz = np.concatenate([by_gates, dc * take * (1 - new**2)], axis=2)
            by_drive[:, :, t] = dz
            by_state_weight += h.transpose(0, 2, 1) @ dz
            dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * keep
        by_both = by_drive @ w["input"].transpose(0, 2, 1)[:, None]
        by_embed = np.zeros_like(w["embed"])
        np.add.at(by_embed, seen["chars"], by_both[0] + by_both[1][:, ::-1])
        return {
            "embed": by_embed,
            "input": np.einsum("dbte,dbtz->dez", seen["both"], by_drive),
            "state": by_state_weight,
            "bias": by_drive.sum(axis=(1, 2))[:, None],
            "output": np.einsum("bth,btk->hk", seen["joined"], by_score),
            "tag": by_score.sum(axis=(0, 1)),
            "transition": by_move,
        }

    def fit(self, chars: np.ndarray, truth: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on random batches, at a rate that falls to zero."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        spread = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            picked = random.integers(0, len(chars), batch)
            for k, g in self.gradients(chars[picked], truth[picked]).items():
                g = np.clip(g / batch, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                scaled = (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
                self.w[k] -= (rate * (1 - step / (steps + 1)) * scaled).astype(np.float32)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of one stretch of text, given its characters' scores."""
        best, came = scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.w["transition"]
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for row in reversed(came):
            tags.append(int(row[tags[-1]]))
        return np.array(tags[::-1])
