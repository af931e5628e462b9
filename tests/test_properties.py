"""Property checks of the pure helpers behind the Spark jobs."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradefloor.operators import smoothing

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(finite, min_size=1, max_size=60), st.integers(min_value=2, max_value=40))
def test_ema_equals_the_sequential_recurrence(values, span):
    alpha = smoothing.span_alpha(span)
    got = smoothing.ema(np.array(values, dtype=float), alpha)
    e = None
    for x, g in zip(values, got):
        e = x if e is None else (1 - alpha) * e + alpha * x
        assert math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-6)
