"""sRGB (0-255) to CIELAB (CIE 1976, D65 white) as SQL expressions.

The expressions are plain SQL text so the same conversion can run as a column
expression or inside a saved ``SQLTransformer`` stage of a fitted pipeline. Every
constant is written as a double (``CAST(... AS DOUBLE)``): a bare ``1.0 / 3.0`` would be
decimal arithmetic and lose digits.
"""

from __future__ import annotations

# sRGB to XYZ matrix (D65) and the D65 reference white, as published for sRGB.
SRGB_TO_XYZ = (
    (0.4124, 0.3576, 0.1805),
    (0.2126, 0.7152, 0.0722),
    (0.0193, 0.1192, 0.9505),
)
D65_WHITE = (0.95047, 1.0, 1.08883)
# CIE constants: epsilon = 216/24389 and kappa = 24389/27.
LAB_EPSILON = 216.0 / 24389.0
LAB_KAPPA = 24389.0 / 27.0


def _d(v: float) -> str:
    return f"CAST({v!r} AS DOUBLE)"


def _linear(channel: str) -> str:
    c = f"(CAST({channel} AS DOUBLE) / {_d(255.0)})"
    return (f"(CASE WHEN {c} <= {_d(0.04045)} THEN {c} / {_d(12.92)} "
            f"ELSE pow(({c} + {_d(0.055)}) / {_d(1.055)}, {_d(2.4)}) END)")


def _f(t: str) -> str:
    return (f"(CASE WHEN {t} > {_d(LAB_EPSILON)} THEN pow({t}, {_d(1.0 / 3.0)}) "
            f"ELSE ({_d(LAB_KAPPA)} * {t} + {_d(16.0)}) / {_d(116.0)} END)")


def lab_sql(r: str = "R", g: str = "G", b: str = "B") -> dict[str, str]:
    """SQL expressions for ``labL``, ``labA`` and ``labB`` from the columns ``r, g, b``."""
    lin = (_linear(r), _linear(g), _linear(b))
    xyz = []
    for row, white in zip(SRGB_TO_XYZ, D65_WHITE):
        s = " + ".join(f"{_d(k)} * {v}" for k, v in zip(row, lin))
        xyz.append(f"(({s}) / {_d(white)})")
    fx, fy, fz = (_f(t) for t in xyz)
    return {
        "labL": f"{_d(116.0)} * {fy} - {_d(16.0)}",
        "labA": f"{_d(500.0)} * ({fx} - {fy})",
        "labB": f"{_d(200.0)} * ({fy} - {fz})",
    }


def lab_statement(table: str = "__THIS__") -> str:
    """A ``SELECT *, labL, labA, labB FROM table`` statement for ``SQLTransformer``."""
    cols = ", ".join(f"{expr} AS {name}" for name, expr in lab_sql().items())
    return f"SELECT *, {cols} FROM {table}"
