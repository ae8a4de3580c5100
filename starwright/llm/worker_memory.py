"""One large helper that a Python worker keeps from task to task."""

from __future__ import annotations

_HELD: dict = {}


def kept(make, argument):
    """``make(argument)``, made once while no other helper is asked for.

    Workers outlive tasks and jobs.  Keeping only the latest helper bounds
    their memory when one operator follows another.
    """
    key = (make, argument)
    if key not in _HELD:
        _HELD.clear()  # before the next one takes up memory
        _HELD[key] = make(argument)
    return _HELD[key]


def release() -> None:
    """Forget the helper, for steps that need the memory and no helper."""
    _HELD.clear()
