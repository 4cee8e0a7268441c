"""Rule documents as immutable Python values.

A rule file is JSON of the form ``{"rules": [...]}``. Each rule has a name,
a list of conditions that are ANDed, and an ordered list of outputs::

    {"rule": "early",
     "conditions": [{"field": "dias_vencidos_inicial", "operation": "between",
                     "values": [1, 30]}],
     "outputs": [{"field": "regla", "value": "early"}]}

A condition carries its literals under ``values`` or ``value`` (``values``
wins when both exist). Only rules are held on the driver; table rows never
are.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

MISSING = object()

# The operations a condition may name.
MEMBERSHIP_OPS = ("in", "not in")
RANGE_OPS = ("between",)
COMPARISON_OPS = ("=", ">", "<", ">=", "<=")
KNOWN_OPS = MEMBERSHIP_OPS + RANGE_OPS + COMPARISON_OPS


@dataclass(frozen=True)
class Condition:
    field: Any
    operation: Any
    values: Any = MISSING
    position: int = 0

    @property
    def has_values(self) -> bool:
        return self.values is not MISSING


@dataclass(frozen=True)
class Output:
    field: Any
    value: Any = MISSING
    position: int = 0


@dataclass(frozen=True)
class Rule:
    name: Any
    conditions: tuple[Condition, ...]
    outputs: tuple[Output, ...]
    position: int = 0
    has_conditions_key: bool = True
    has_outputs_key: bool = True


@dataclass(frozen=True)
class RuleSet:
    """An ordered list of rules, named after the file it came from."""

    rules: tuple[Rule, ...]
    name: str = "rules"
    meta: dict = field(default_factory=dict, compare=False)

    def __len__(self) -> int:
        return len(self.rules)

    @classmethod
    def from_dict(cls, doc: dict, name: str = "rules") -> "RuleSet":
        raw_rules = doc.get("rules", []) if isinstance(doc, dict) else []
        rules = []
        for rpos, raw in enumerate(raw_rules):
            raw = raw if isinstance(raw, dict) else {}
            conds = []
            for cpos, c in enumerate(raw.get("conditions") or []):
                c = c if isinstance(c, dict) else {}
                if "values" in c:
                    vals = c["values"]
                elif "value" in c:
                    vals = c["value"]
                else:
                    vals = MISSING
                conds.append(Condition(c.get("field", MISSING), c.get("operation", MISSING), vals, cpos))
            outs = []
            for opos, o in enumerate(raw.get("outputs") or []):
                o = o if isinstance(o, dict) else {}
                outs.append(Output(o.get("field", MISSING), o.get("value", MISSING), opos))
            rules.append(
                Rule(
                    raw.get("rule"),
                    tuple(conds),
                    tuple(outs),
                    rpos,
                    has_conditions_key="conditions" in raw,
                    has_outputs_key="outputs" in raw,
                )
            )
        return cls(tuple(rules), name)

    @classmethod
    def from_json(cls, text: str, name: str = "rules") -> "RuleSet":
        return cls.from_dict(json.loads(text), name)

    def concat(self, other: "RuleSet", name: str | None = None) -> "RuleSet":
        """Rules of ``self`` followed by those of ``other``, renumbered."""
        rules = [
            Rule(r.name, r.conditions, r.outputs, i, r.has_conditions_key, r.has_outputs_key)
            for i, r in enumerate(self.rules + other.rules)
        ]
        return RuleSet(tuple(rules), name or f"{self.name}+{other.name}")


def rule_set(rules: list[dict] | dict, name: str = "rules") -> RuleSet:
    """Build a RuleSet from a list of rule dicts or a full document."""
    doc = rules if isinstance(rules, dict) else {"rules": rules}
    return RuleSet.from_dict(doc, name)
