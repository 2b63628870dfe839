import decimal
import math


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _key(v):
    """Sort key that is stable under floating-point summation noise."""
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.5g}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (0, v is None, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, duck_rows) -> bool:
    """Same multiset of rows, doubles equal to a relative 1e-9."""
    a = sorted((tuple(_plain(x) for x in r) for r in spark_rows), key=lambda r: tuple(_key(x) for x in r))
    b = sorted((tuple(_plain(x) for x in r) for r in duck_rows), key=lambda r: tuple(_key(x) for x in r))
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
