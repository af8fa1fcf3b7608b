"""Finding credentials in texts with one automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.automata import Automaton, compile_expressions
from fleetlens.llm.tokens import text_runs


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` finds leftmost, longest, non-overlapping matches; those whose last
    group is shorter than ``least`` bytes are dropped. ``trigger`` is a short
    expression that every kept match contains; a scan looks for triggers only.
    """

    kind: str
    pattern: str
    trigger: str
    any_case: bool = False
    least: int = 0


_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

RULES = (
    Rule("assign", _NAMED + "([A-Za-z0-9+/_.=-]+)", _NAMED + "[A-Za-z0-9+/_.=-]{6}", any_case=True, least=6),
    Rule("access", "AKIA[A-Z0-9]{16,}", "AKIA[A-Z0-9]{16}"),
    Rule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", "-----BEGIN "),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]{36,}", "gh[opsur]_[A-Za-z0-9]"),
    Rule("chat", "xox[abeoprs]-[A-Za-z0-9-]{10,}", "xox[abeoprs]-"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ[A-Za-z0-9_-]{4}"),
)
#: The rules any credential scan should have; the others add known token formats.
BASE_KINDS = ("assign", "access", "hex")

_LANE = 512
_FEW = 16


class Scanner:
    """All rules compiled: one automaton that finds triggers, one that measures matches."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.triggers = compile_expressions([(r.trigger, r.any_case) for r in rules], anywhere=True)
        self.matches = compile_expressions([(r.pattern, r.any_case) for r in rules], anywhere=False)
        self.groups = [re.compile(r.pattern.encode(), re.I * r.any_case) if r.least else None for r in rules]
        dead = int(np.flatnonzero(self.matches.alive == 0)[0])
        self.borders = self.triggers.breaks(0) & self.matches.breaks(dead)
        if not self.borders[10]:
            raise ValueError("rules must not match across lines")
        self.flat = self.triggers.table.reshape(-1)
        self.found = int(np.flatnonzero(self.triggers.accepts)[0])
        self.steps = self.matches.table.tolist()

    def suspicious(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of ``data`` with a trigger; no match reaches over their ends.

        The bytes are cut into lanes behind bytes that no match can contain, and
        all lanes take their steps together.
        """
        cuts = np.flatnonzero(self.borders[data]) + 1
        marks = np.searchsorted(cuts, np.arange(_LANE, len(data), _LANE))
        starts = np.unique(np.concatenate([[0], cuts[marks[marks < len(cuts)]]]))
        starts = starts[starts < len(data)]
        stops = np.append(starts[1:], len(data))
        kinds = self.triggers.kind[data].astype(np.int32)
        width = self.triggers.table.shape[1]
        lane, at, stop = np.arange(len(starts)), starts.copy(), stops
        state = np.zeros(len(starts), np.int32)
        hits = []
        while len(lane) > _FEW:
            state = self.flat[state * width + kinds[at]]
            at = at + 1
            going = (at < stop) & (state != self.found)
            if not going.all():
                hits.append(lane[state == self.found])
                lane, at, stop, state = lane[going], at[going], stop[going], state[going]
        table = self.triggers.table.tolist() if len(lane) else []
        for one, here, end, now in zip(lane.tolist(), at.tolist(), stop.tolist(), state.tolist(), strict=True):
            for kind in kinds[here:end].tolist():
                now = table[now][kind]
            if now == self.found:
                hits.append(np.array([one]))
        for one in np.sort(np.concatenate(hits)).tolist() if hits else []:
            yield int(starts[one]), int(stops[one])

    def spans(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, rule) of the matches in a short stretch of bytes, by start."""
        kinds = self.matches.kind[np.frombuffer(text, np.uint8)].tolist()
        accepts, alive = self.matches.accepts.tolist(), self.matches.alive.tolist()
        free_from = [0] * len(self.rules)
        for start in range(len(text)):
            open_ = sum(1 << i for i, at in enumerate(free_from) if at <= start)
            state, ends = 0, {}
            for at in range(start, len(text)):
                state = self.steps[state][kinds[at]]
                if not alive[state] & open_:
                    break
                if hit := accepts[state] & open_:
                    ends[hit] = at + 1
            for i, rule in enumerate(self.rules):
                if end := max((e for hit, e in ends.items() if hit >> i & 1), default=0):
                    free_from[i] = end
                    if not rule.least or len(self.groups[i].fullmatch(text[start:end])[self.groups[i].groups]) >= rule.least:
                        yield start, end, i

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Per text the (start, end, rule) of its secrets in code points."""
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        firsts = np.cumsum([0] + [len(x) + 1 for x in texts])
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for low, high in self.suspicious(data) if len(data) else ():
            for start, end, rule in self.spans(data[low:high].tobytes()):
                text = int(np.searchsorted(firsts, low + start, "right")) - 1
                found[text].append((low + start - int(firsts[text]), low + end - int(firsts[text]), rule))
        for text, spans in zip(texts, found, strict=True):
            if spans and not text.isascii():
                points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]).tolist()
                spans[:] = [(points[a], points[b], rule) for a, b, rule in spans]
            spans.sort()
        return found


_KIND = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: kind, start and end (exclusive) in code points of each secret in ``text``.

    Sorted by start, then by the order of the rules. All rows and columns stay; a
    column named ``secrets`` is replaced. Null and empty texts have none.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("secrets")
            field = batch.schema.field(place)
            rows = [
                [{"kind": rules[rule].kind, "start": a, "end": b} for a, b, rule in spans]
                for texts in text_runs(batch.column("text"))
                for spans in scanner.value.scan(texts)
            ]
            yield batch.set_column(place, field, pa.array(rows, field.type))

    wanted = docs.withColumn("secrets", F.lit(None).cast(_KIND))
    return wanted.mapInArrow(scan, wanted.schema)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each secret, or each run of overlapping ones, replaced by its kind in brackets."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(found: DataFrame) -> DataFrame:
    """Blank out the ``secrets`` that ``find_secrets`` added in ``text``, then drop that column."""

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [
                redact(text, [(s["start"], s["end"], s["kind"]) for s in spans]) if spans else text
                for text, spans in zip(batch.column("text").to_pylist(), batch.column("secrets").to_pylist(), strict=True)
            ]
            field = batch.schema.field(place)
            yield batch.set_column(place, field, pa.array(texts, field.type)).drop_columns(["secrets"])

    return found.mapInArrow(blank, found.drop("secrets").schema)


__all__ = ["Automaton", "BASE_KINDS", "RULES", "Rule", "Scanner", "find_secrets", "redact_secrets"]
