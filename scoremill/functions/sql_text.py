"""Helpers for rendering identifiers and literals as Spark SQL.

A scorecard contains hundreds of constants. Passing them to Spark as one SQL expression takes a single JVM call,
whereas the ``Column`` API would take several per constant.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

Constant = int | float | str | Sequence | Mapping | None

# Each branch compiles to about 65 bytes, and a stage's method must also fit its scan, joins and other columns.
MAX_INLINED_BRANCHES = 60

_NEEDS_ESCAPE = re.compile(r"[^A-Za-z0-9 _.,-]")


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that it can safely contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Render ``value`` losslessly as SQL. Floats become doubles, sequences become arrays and mappings become maps."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + _NEEDS_ESCAPE.sub(lambda m: f"\\U{ord(m.group()):08X}", value)
                + "'"
            )
        case float() if math.isfinite(value):
            return f"{float(value)!r}D"
        case float():
            return f"double('{float(value)}')"
        case int():
            return str(value)
        case Mapping():
            return f"map_from_arrays({literal(list(value))}, {literal(list(value.values()))})"
        case _:
            return f"array({', '.join(map(literal, value))})"


def split_case_codegen(case_exprs: Iterable[str]) -> list[str]:
    """Return a projection's numeric CASE expressions, bypassing whole-stage codegen if there are too many branches.

    Whole-stage codegen puts a projection into a single method. The JVM does not JIT-compile methods over 8,000 bytes,
    so they run at a third of the speed or less. A projection that contains a lambda is compiled separately into many
    small methods, so a no-op lambda term is added when the branch count exceeds ``MAX_INLINED_BRANCHES``.
    """
    case_exprs = list(case_exprs)
    if sum(expr.count("WHEN ") for expr in case_exprs) > MAX_INLINED_BRANCHES:
        case_exprs[0] = f"({case_exprs[0]} + size(filter(array(0), entry -> false)))"
    return case_exprs
