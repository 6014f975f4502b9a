"""A character tagger: a bidirectional LSTM scores tags, a CRF picks the best sequence.

Plain numpy, small enough to train on the driver in seconds and to ship to every task.  Texts
are read in windows that overlap by half.  A character's scores are averaged over the windows
that see it, weighted towards their middles, and one Viterbi pass then decodes each whole
stretch, so a span is never cut or found twice at a window's edge.
"""

from __future__ import annotations

import numpy as np

#: Characters of padded stretches that are decoded together; a longer stretch is decoded alone.
DECODED = 1 << 18
#: Characters from one window to the next; a window has twice as many.
STEP = 32
HIDDEN = 16
#: Characters are read as kinds: letters and digits by class, common marks by themselves.
_MARKS = "@.-+() \n_:=\"'/,"
ALPHABET = np.full(129, 4, np.int64)  # 4: any other mark; index 128 stands for all non-ASCII
ALPHABET[128] = 5
for _first, _last, _code in (("0", "9", 1), ("a", "z", 2), ("A", "Z", 3)):
    ALPHABET[ord(_first) : ord(_last) + 1] = _code
for _i, _mark in enumerate(_MARKS):
    ALPHABET[ord(_mark)] = 6 + _i
CODES = 6 + len(_MARKS)  # 0 pads


def encode(text: str) -> np.ndarray:
    """The kind of every character."""
    return ALPHABET[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags 0..n_tags-1 for characters; 0 means outside of any span."""

    def __init__(self, n_tags: int, seed: int = 0):
        chance = np.random.default_rng(seed)
        draw = lambda *shape: (chance.normal(0, 0.2, shape)).astype(np.float32)
        self.params = {
            "in_f": draw(CODES, 4 * HIDDEN), "in_b": draw(CODES, 4 * HIDDEN),
            "back_f": draw(HIDDEN, 4 * HIDDEN), "back_b": draw(HIDDEN, 4 * HIDDEN),
            "out": draw(2 * HIDDEN, n_tags), "bias": draw(n_tags), "move": draw(n_tags, n_tags),
        }

    def _read(self, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, HIDDEN) of one direction."""
        into, back = self.params["in_" + way], self.params["back_" + way]
        h = c = np.zeros((len(codes), HIDDEN), np.float32)
        out = np.empty((codes.shape[1], len(codes), HIDDEN), np.float32)
        for t in range(codes.shape[1]) if way == "f" else reversed(range(codes.shape[1])):
            z = into[codes[:, t]] + h @ back
            gates, fresh = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            old_c, old_h = c, h
            c = f * c + i * fresh
            flat = np.tanh(c)
            out[t] = h = o * flat
            if keep is not None:
                keep.append((t, i, f, o, fresh, old_c, old_h, flat))
        return out

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (window, time, tag) of windows of characters."""
        both = np.concatenate([self._read(codes, "f"), self._read(codes, "b")], 2)
        return (both @ self.params["out"] + self.params["bias"]).transpose(1, 0, 2)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log likelihood of ``tags``."""
        p, (n, size) = self.params, codes.shape
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._read(codes, w, kept[w]) for w in "fb"], 2)
        score = both @ p["out"] + p["bias"]
        ahead, behind = [score[0]], [np.zeros_like(score[0])]
        for t in range(1, size):
            ahead.append(_log_sum(ahead[-1][:, :, None] + p["move"], 1) + score[t])
            behind.append(_log_sum(p["move"] + (score[size - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        every, rows = np.arange(n), {k: np.zeros_like(v) for k, v in p.items()}
        d_score = np.exp(np.stack(ahead) + np.stack(behind) - total)
        for t in range(size):
            d_score[t, every, tags[:, t]] -= 1
            if t:
                both_tags = ahead[t - 1][:, :, None] + p["move"] + (score[t] + behind[t])[:, None, :]
                rows["move"] += np.exp(both_tags - total[:, :, None]).sum(0)
                np.add.at(rows["move"], (tags[:, t - 1], tags[:, t]), -1)
        rows["out"] = np.einsum("tbh,tbk->hk", both, d_score)
        rows["bias"] = d_score.sum((0, 1))
        d_both = d_score @ p["out"].T
        for w, part in (("f", d_both[:, :, :HIDDEN]), ("b", d_both[:, :, HIDDEN:])):
            d_h = d_c = np.zeros((n, HIDDEN), np.float32)
            for t, i, f, o, fresh, old_c, old_h, flat in reversed(kept[w]):
                d_h = d_h + part[t]
                d_c = d_c + d_h * o * (1 - flat**2)
                d_z = np.concatenate(
                    [d_c * fresh * i * (1 - i), d_c * old_c * f * (1 - f), d_h * flat * o * (1 - o), d_c * i * (1 - fresh**2)], 1
                )
                np.add.at(rows["in_" + w], codes[:, t], d_z)
                rows["back_" + w] += old_h.T @ d_z
                d_h, d_c = d_z @ p["back_" + w].T, d_c * f
        return {k: v / n for k, v in rows.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, speed: float = 0.02) -> None:
        """Learn from windows of characters and their tags with Adam."""
        chance = np.random.default_rng(2)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for step in range(1, steps + 1):
            part = chance.integers(0, len(codes), batch)
            pace = speed * (1 - step / (steps + 1))
            for k, g in self._gradients(codes[part], tags[part]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g**2
                self.params[k] -= (pace * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tags of each padded sequence (sequence, time, tag)."""
        rows, time, kinds = scores.shape
        best, came = scores[:, 0], np.empty((time, rows, kinds), np.int8)
        for t in range(1, time):
            options = best[:, :, None] + self.params["move"]
            live = (t < lengths)[:, None]
            came[t] = np.where(live, options.argmax(1), np.arange(kinds))
            best = np.where(live, options.max(1) + scores[:, t], best)
        tags = np.empty((rows, time), np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(time - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(rows), tags[:, t]]
        return tags

    def tag(self, texts: list[np.ndarray], wanted: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Tag the stretches of texts around characters of the ``wanted`` kinds.

        ``texts`` are encoded.  Returns (text, start, tags, chance that each character lies in any span).
        """
        blocks = set()
        for i, codes in enumerate(texts):
            for b in np.unique(np.flatnonzero(np.isin(codes, wanted)) // STEP).tolist():
                blocks.update((i, x) for x in (b - 1, b, b + 1) if 0 <= x * STEP < len(codes))
        if not blocks:
            return []
        place = {b: k for k, b in enumerate(sorted(blocks))}
        windows = sorted({(i, k) for i, b in blocks for k in (b - 1, b)})
        total = np.zeros((len(place), STEP, len(self.params["bias"])), np.float32)
        slope = np.minimum(np.arange(2 * STEP) + 1, 2 * STEP - np.arange(2 * STEP)).astype(np.float32)[:, None] / (STEP + 1)
        for begin in range(0, len(windows), 1024):
            part = windows[begin : begin + 1024]
            codes = np.zeros((len(part), 2 * STEP), np.int64)
            for row, (i, k) in enumerate(part):
                seen = texts[i][max(0, k * STEP) : (k + 2) * STEP]
                at = STEP if k < 0 else 0
                codes[row, at : at + len(seen)] = seen
            for (i, k), score in zip(part, self.scores(codes) * slope):
                for half, b in ((0, (i, k)), (1, (i, k + 1))):
                    if b in place:
                        total[place[b]] += score[half * STEP : (half + 1) * STEP]
        runs, order = [], list(place)
        for b in order:
            if runs and runs[-1][0] == b[0] and runs[-1][2] == b[1]:
                runs[-1][2] += 1
            else:
                runs.append([b[0], b[1], b[1] + 1])
        runs.sort(key=lambda r: r[2] - r[1])
        out, begin = [], 0
        while begin < len(runs):
            # The runs are sorted by length, so the last of some is the longest.
            some = 1
            while begin + some < len(runs) and (some + 1) * (runs[begin + some][2] - runs[begin + some][1]) * STEP <= DECODED:
                some += 1
            part = runs[begin : begin + some]
            begin += some
            lengths = np.array([min(e * STEP, len(texts[i])) - b * STEP for i, b, e in part])
            scores = np.zeros((len(part), lengths.max(), total.shape[2]), np.float32)
            for row, (i, b, e) in enumerate(part):
                k = place[i, b]
                scores[row, : lengths[row]] = total[k : k + e - b].reshape(-1, total.shape[2])[: lengths[row]]
            tags = self.decode(scores, lengths)
            sure = 1 - np.exp(scores[:, :, 0] - _log_sum(scores, 2))
            out += [(i, b * STEP, tags[r, : lengths[r]], sure[r, : lengths[r]]) for r, (i, b, _) in enumerate(part)]
        return out
