"""URL allow/block filtering with glob rules, matched simultaneously by a bit-parallel automaton.

Each glob byte maps to one bit in a bit vector of 64-bit words (Shift-And). Each URL byte advances
every glob with one shift and two masks, so no pattern can cause backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leafcast.functions.sql import column
from leafcast.llm.arrays import flatten_bytes
from leafcast.llm.workers import Columns, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Each state needs 64 bytes of masks, so this caps the automaton sent to executors at 64 MB.
MAX_STATES = 2**20

_HOST_AND_PATH_PATTERN = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_STATE_WORDS_PER_BATCH = 2**16
_STEPS_BETWEEN_CHECKS = 32

_ANY_BYTE = np.ones(256, bool)
_NOT_SLASH = np.arange(256) != ord("/")
_UTF8_CONTINUATION = np.arange(256) >> 6 == 0b10


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains.

    In both fields, ``?`` matches one character and ``*`` any sequence, excluding slashes. In the path,
    ``**`` also matches slashes.
    """

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a valid rule: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        host = re.sub(r"\*+", "*", self.host.encode().lower().decode())
        paths = [self.path + "**"] if self.path else ["", "/**"]
        return [prefix + host + path for prefix in ("", "*.") for path in paths]


class GlobAutomaton:
    """A multi-pattern matcher that finds the first glob to fully match a text.

    Each glob has a start state and one state per atom. ``advance[byte]`` masks the states entered from
    their predecessor on that byte, and ``stay[byte]`` masks the states with a wildcard self-loop.
    """

    def __init__(self, globs: Sequence[str]):
        state_counts = np.array(
            [1 + len(glob.replace("*", "").encode()) for glob in globs], np.int64
        )
        if state_counts.sum() > MAX_STATES:
            raise ValueError(f"the rules need more than {MAX_STATES} states")
        self.final_states = np.cumsum(state_counts) - 1
        n_words = int(state_counts.sum()) // 64 + 1
        self.advance, self.stay = np.zeros((2, 256, n_words), np.uint64)
        self.initial, self.final = np.zeros((2, n_words), np.uint64)
        for glob, state in zip(globs, (self.final_states - state_counts + 1).tolist()):
            self._add(glob, state)
        self.settled = self.final & np.bitwise_and.reduce(self.stay)

    def _add(self, glob: str, state: int) -> None:
        def set_state_bit(masks: np.ndarray, *byte_indices: np.ndarray | int) -> None:
            masks[*byte_indices, state // 64] |= np.uint64(1 << state % 64)

        set_state_bit(self.initial)
        for atom in re.findall(rb"\*+|.", glob.encode(), re.DOTALL):
            if atom.startswith(b"*"):
                set_state_bit(self.stay, _NOT_SLASH if atom == b"*" else _ANY_BYTE)
                continue
            state += 1
            if atom == b"?":
                set_state_bit(self.advance, _NOT_SLASH & ~_UTF8_CONTINUATION)
                set_state_bit(self.stay, _UTF8_CONTINUATION)
            else:
                set_state_bit(self.advance, atom[0])
        set_state_bit(self.final)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        data, offsets = flatten_bytes(texts)
        match_indices = np.full(len(texts), len(self.final_states))
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.initial))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._run(data, offsets[start : start + batch_size + 1]) & self.final
            )
            matched_rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[matched_rows] != 0).argmax(axis=1)
            bits = accepted[matched_rows, word_indices]
            trailing_zeros = np.bitwise_count(~bits & (bits - np.uint64(1)))
            match_indices[start + matched_rows] = np.searchsorted(
                self.final_states, 64 * word_indices + trailing_zeros
            )
        return match_indices

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the active states after each text. Texts advance in lockstep and exit early once their states cannot change."""
        end_states = np.tile(self.initial, (len(offsets) - 1, 1))
        active_rows = np.flatnonzero(np.diff(offsets))
        states, steps = end_states[active_rows], 0
        while len(active_rows):
            byte = data[offsets[active_rows] + steps]
            shifted = states << np.uint64(1)
            shifted[:, 1:] |= states[:, :-1] >> np.uint64(63)
            states = shifted & self.advance[byte] | states & self.stay[byte]
            steps += 1
            done = offsets[active_rows] + steps == offsets[active_rows + 1]
            if steps % _STEPS_BETWEEN_CHECKS == 0:
                done |= ~(states & ~self.settled).any(axis=1)
            if done.any():
                end_states[active_rows[done]] = states[done]
                active_rows = active_rows[~done]
                states = states[~done]
        return end_states


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` to each row without a shuffle.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. URLs may be of any length. Duplicate
    rows are preserved, empty input yields empty output, and existing columns with the same names are replaced.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs()])
    rules_by_glob = [rule for rule in sorted_rules for _ in rule.globs()]
    names = pa.array([*(rule.name for rule in rules_by_glob), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules_by_glob), default])

    def match_urls(urls: pa.Array) -> Columns:
        host, path = (
            part.fill_null("")
            for part in pc.extract_regex(
                urls.cast(pa.string()), _HOST_AND_PATH_PATTERN
            ).flatten()
        )
        host = pc.ascii_lower(host)
        match_indices = automaton.first_match(
            pc.binary_join_element_wise(host, path, "")
        )
        return {
            "host": host,
            "path": path,
            "rule": names.take(match_indices),
            "verdict": verdicts.take(match_indices),
        }

    return with_computed_columns(
        pages,
        column(url),
        match_urls,
        "host string, path string, rule string, verdict string",
    )
