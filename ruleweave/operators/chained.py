"""Long chains of rules, where rules test what earlier ones assigned, as one
fold over the rules that can match a row.

A column that rules assign holds its first value or one of a few literals, and
whether a literal passes a condition is known before any row is read. The fold
therefore keeps all it needs of a row as bits of a few whole numbers: for each
column the place of its literal in a list (0 for the first value), and for each
condition that later rules test whether it holds now. A rule matches if its
bits are set; it then clears and sets the bits of the columns that it assigns.
Conditions on columns that no earlier rule assigned are tested before the fold,
and only for the rule sets whose guard takes the row. The plan has the same few
steps for any number of rules.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from ruleweave.functions.literals import ident, quote, typed_lit
from ruleweave.plans.compiler import Assignment, RulePlan

DUE, START, LAST = "__due", "__start", "__last"
WORD = 64


def _words(numbers: list[int], word: int) -> str:
    """One word of each number as a constant array in SQL text."""
    parts = [number >> WORD * word & 2**WORD - 1 for number in numbers]
    return f"from_json({quote(json.dumps([p - 2**WORD if p >> WORD - 1 else p for p in parts]))}, 'array<bigint>')"


def passing(spark: SparkSession, field: str, literals: list[str], conditions: list[str]) -> dict[str, bytes]:
    """For each condition on ``field`` a byte per literal: 1 where it holds."""
    tests = ", ".join(f"coalesce({c}, false)" for c in conditions)
    rows = spark.sql(f"SELECT {tests} FROM VALUES {', '.join(f'({v})' for v in literals)} AS v({ident(field)})").collect()
    return {c: bytes(row[k] for row in rows) for k, c in enumerate(conditions)}


def chained_steps(plan: RulePlan, spark: SparkSession) -> list[tuple]:
    """The steps of a plan after its casts: ``("project", columns, dropped)``
    and ``("observe", metrics)``, expressions as SQL text."""
    assigned: dict[tuple[int, int], list[Assignment]] = {key: [] for key in plan.tests}
    literals: dict[str, dict[str, int]] = {}
    for a in (a for stage in plan.stages for a in stage.assignments):
        assigned[a.segment, a.rule_pos].append(a)
        places = literals.setdefault(a.field, {})
        places.setdefault(typed_lit(a.value, plan.output_types[a.field]), len(places) + 1)

    def place(a: Assignment) -> int:
        return literals[a.field][typed_lit(a.value, plan.output_types[a.field])]

    wanted: dict[str, dict[str, None]] = {}
    for name, text in (test for tests in plan.tests.values() for test in tests if test[0] in literals):
        wanted.setdefault(name, {})[text] = None
    passes = {name: passing(spark, name, list(literals[name]), list(texts)) for name, texts in wanted.items()}

    size = 0

    def take(width: int) -> int:
        """The first of ``width`` free bits of one word."""
        nonlocal size
        if size % WORD + width > WORD:
            size += WORD - size % WORD
        size += width
        return size - width

    widths = {name: len(places).bit_length() for name, places in literals.items()}
    chosen = {name: take(width) for name, width in widths.items()}
    holds: dict[str, dict[str, int]] = {name: {} for name in literals}
    due: dict[int, list[str]] = {}
    needs, assigns = [], []
    written: dict[int, set[str]] = {}
    hits = {tuple(map(int, cid.split("_")[:2])): name for stage in plan.stages for name, cid in stage.hits}
    for k, ((segment, position), conditions) in enumerate(plan.tests.items()):
        before = written.setdefault(segment, set())
        first = " AND ".join(text for name, text in conditions if name not in before) or "true"
        due.setdefault(segment, []).append(f"IF({first}, {k}, -1)")
        need = 0
        for name, text in conditions:
            if name in before:
                if text not in holds[name]:
                    holds[name][text] = take(1)
                need |= 1 << holds[name][text]
        needs.append(need)
        # An output runs only if the row still passes after the outputs before it.
        outputs = sorted(assigned[segment, position], key=lambda a: a.output_pos)
        last = next((a.output_pos for a in outputs if any(name == a.field and not passes[name][text][place(a) - 1] for name, text in conditions)), len(outputs))
        assigns.append({a.field: place(a) for a in outputs if a.output_pos <= last})
        before.update(assigns[-1])
    matched = [take(1) if key in hits else -1 for key in plan.tests]

    keeps, puts = [], []
    for values, bit in zip(assigns, matched):
        cleared, put = 0, 1 << bit if bit >= 0 else 0
        for name, literal in values.items():
            cleared |= (1 << widths[name]) - 1 << chosen[name]
            put |= literal << chosen[name]
            for text, held in holds[name].items():
                cleared |= 1 << held
                put |= passes[name][text][literal - 1] << held
        keeps.append(~cleared)
        puts.append(put)

    words = range(size // WORD + 1)
    # A higher-order function keeps Spark from generating one method for the
    # whole projection, which the JVM would not compile at this length.
    taken = f"exists(array({', '.join(plan.guards) or 'true'}), g -> g)"
    none = "CAST(array() AS array<int>)"
    by_segment = []
    for segment, rules in due.items():
        found = f"array_remove(array({', '.join(rules)}), -1)"
        guard = f"__g_{segment}"
        by_segment.append(f"IF({guard}, {found}, {none})" if guard in plan.guards else found)
    start: list[list[str]] = [["0L"] for _ in words]
    for text, held in (item for texts in holds.values() for item in texts.items()):
        start[held // WORD].append(f"IF({text}, shiftleft(1L, {held % WORD}), 0L)")
    packed = {DUE: f"IF({taken}, concat({', '.join(by_segment)}), {none})", START: f"array({', '.join(' | '.join(bits) for bits in start)})"}

    matches = " AND ".join(f"({_words(needs, w)}[k] & ~s[{w}]) = 0L" for w in words if any(n >> WORD * w & 2**WORD - 1 for n in needs)) or "true"
    after = ", ".join(f"(s[{w}] & {_words(keeps, w)}[k]) | {_words(puts, w)}[k]" for w in words)
    fold = {LAST: f"aggregate({DUE}, {START}, (s, k) -> IF({matches}, array({after}), s))"}
    metrics = {hits[key]: f"count_if(getbit({LAST}[{bit // WORD}], {bit % WORD}) = 1)" for key, bit in zip(plan.tests, matched) if key in hits}
    values = {}
    for name, places in literals.items():
        literal = f"(shiftrightunsigned({LAST}[{chosen[name] // WORD}], {chosen[name] % WORD}) & {2 ** widths[name] - 1}L)"
        values[name] = f"IF({literal} = 0L, {ident(name)}, array({', '.join(places)})[{literal} - 1L])"
    return [("project", packed, set(plan.guards)), ("observe", {}), ("project", fold, {DUE, START}), ("observe", metrics), ("project", values, {LAST})]
