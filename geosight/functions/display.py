"""Display helpers for tables and maps: icon keys, natural order, rounding, search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of report columns, as shown in the table view.
DISPLAY_LABELS = {
    "name": "Name",
    "image_path": "Icon",
    "count_poke": "Count Pokes",
    "percentage": "Pokemon %",
    "avg_level": "Avg Level",
    "avg_iv": "Avg IV",
    "iv_100": "IV 100",
    "iv100_percentage": "IV 100%",
    "iv_0": "IV 0",
    "iv0_percentage": "IV 0%",
    "shinies": "Shinies",
    "shiny_odds": "Shiny %",
    "little_top_1": "Little Top 1",
    "little_top1_percentage": "Little Top %",
    "great_top_1": "Great Top 1",
    "great_top1_percentage": "Great Top %",
    "ultra_top_1": "Ultra Top 1",
    "ultra_top1_percentage": "Ultra Top %",
}

# Report columns rounded to three places for display.
ROUNDED_COLUMNS = (
    "percentage", "avg_level", "avg_iv", "iv100_percentage", "iv0_percentage", "shiny_odds",
    "little_top1_percentage", "great_top1_percentage", "ultra_top1_percentage",
)

# Columns the table view hides.
HIDDEN_COLUMNS = ("pokemon_id", "form", "avg_lat", "avg_lon")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def icon_key(pokemon_id: Column | str = "pokemon_id", form: Column | str = "form") -> Column:
    """``{id}.png`` for form 0 or NULL, else ``{id}_f{form}.png``."""
    pid, frm = _col(pokemon_id).cast("string"), _col(form)
    plain = F.concat(pid, F.lit(".png"))
    return F.when(frm.isNull() | (frm == 0), plain).otherwise(
        F.concat(pid, F.lit("_f"), frm.cast("string"), F.lit(".png"))
    )


def icon_url(base: str, pokemon_id: Column | str = "pokemon_id", form: Column | str = "form") -> Column:
    return F.concat(F.lit(base), icon_key(pokemon_id, form))


def natural_key(text: Column | str) -> Column:
    """Every digit run as an integer, so keys sort as 2, 2_f9, 2_f61, 10."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"[0-9]+"), 0), lambda s: s.cast("bigint"))


def round_display(value: Column | str, places: int = 3) -> Column:
    """Coerce to a number (bad text gives NULL) and round half to even, like pandas."""
    scale = float(10 ** places)
    return F.rint(_col(value).try_cast("double") * F.lit(scale)) / F.lit(scale)


def regex_search(text: Column | str, pattern: Column | str, literal: bool = False) -> Column:
    """Case-insensitive (accents included) regular-expression search; NULL text never matches."""
    if isinstance(pattern, str):
        body = f"\\Q{pattern}\\E" if literal else pattern
        hit = _col(text).rlike("(?iu)" + body)
    else:
        body = F.concat(F.lit("\\Q"), pattern, F.lit("\\E")) if literal else pattern
        hit = F.rlike(_col(text), F.concat(F.lit("(?iu)"), body))
    return F.coalesce(hit, F.lit(False))
