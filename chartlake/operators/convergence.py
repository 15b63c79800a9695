"""Bound iterative algorithms so they fail rather than return an unconverged result."""

from collections.abc import Iterator


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit without converging."""


def bounded_iterations(algorithm_name: str, limit: int) -> Iterator[int]:
    """Yield `range(limit)`, then raise `ConvergenceError` if the caller has not exited the loop."""
    yield from range(limit)
    raise ConvergenceError(f"{algorithm_name} did not converge in {limit} iterations.")
