"""Spark SQL expression builders for row-level computations."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let-bindings. Each binding may reference earlier ones.

    The optimizer may inline an aliased column into a lambda, where it is re-evaluated for every
    element. A value bound here is evaluated only once.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_sums(array_expr: str) -> str:
    """Build an expression for the inclusive prefix sums of an integer array, in O(n log n)."""
    return let(
        """aggregate(
            sequence(0, int(log2(size(terms) + 1))),
            terms,
            (sums, step) -> transform(sums, (s, i) -> s + nvl(get(sums, i - shiftleft(1, step)), 0))
        )""",
        terms=f"CAST({array_expr} AS ARRAY<BIGINT>)",
    )
