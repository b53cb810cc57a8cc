"""Building blocks of the DuckDB reference SQL that tests compare the Spark queries with.

Each named query's reference SQL is a constant beside its entry point; these snippets state the
shared rules (host, publication date, minutes, levels) once, in DuckDB's dialect.
"""

from __future__ import annotations


def host(col: str) -> str:
    """Host of a url (DuckDB)."""
    return rf"regexp_extract({col}, '^(?:https?://)?(?:[^@/\n]+@)?(?:www\.)?([^:/?\n]*)', 1)"


def trim_ws(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def publish_date(col: str) -> str:
    """Publication date of a text (DuckDB), NULL when it names no real date."""
    t = trim_ws(col)
    pat = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ].*)?$"
    return (
        f"CASE WHEN regexp_matches({t}, '{pat}') THEN TRY_CAST("
        f"regexp_extract({t}, '{pat}', 1) || '-' || lpad(regexp_extract({t}, '{pat}', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '{pat}', 3), 2, '0') AS DATE) END"
    )


def minutes(col: str) -> str:
    """Minutes of a duration text (DuckDB)."""
    return (
        rf"(coalesce(TRY_CAST(regexp_extract({col}, '(\d+)H', 1) AS BIGINT), 0) * 60 + "
        rf"coalesce(TRY_CAST(regexp_extract({col}, '(\d+)M', 1) AS BIGINT), 0))"
    )


def whole_number(col: str) -> str:
    t = trim_ws(col)
    return f"coalesce(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL, false)"


def duration_ok(col: str) -> str:
    return rf"regexp_full_match({col}, 'PT(?:\d+H)?(?:\d+M)?')"


def level(total: str) -> str:
    return f"CASE WHEN {total} < 30 THEN 'easy' WHEN {total} < 60 THEN 'medium' ELSE 'hard' END"


def initcap(col: str) -> str:
    return f"array_to_string(list_transform(string_split({col}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def title_from_url(col: str) -> str:
    no_trailing = f"(CASE WHEN suffix({col}, '/') THEN left({col}, length({col}) - 1) ELSE {col} END)"
    segment = f"(CASE WHEN contains({no_trailing}, '/') THEN (string_split({no_trailing}, '/'))[-1] END)"
    stem = rf"regexp_replace({segment}, '\d+|\..+', '', 'g')"
    return f"(CASE WHEN {stem} <> '' THEN {initcap(f'translate({stem}, chr(45) || chr(95), chr(32) || chr(32))')} END)"


def marker_title(text: str, marker: str) -> str:
    pattern = rf"array_to_string(string_split_regex(trim({marker}), '\s+'), '\s+') || '\s+([A-Za-z0-9_\s]+)'"
    return f"nullif(regexp_extract({text}, {pattern}, 1), '')"


def curated_dump(where: str = "") -> str:
    """The dump curated by its sites' rules, rows of unregistered hosts left out (DuckDB)."""
    keep = "r.rules = 'keep_unknown'"
    name = (
        f"CASE WHEN {keep} THEN (CASE WHEN d.name IS NOT NULL AND d.name <> '' THEN d.name ELSE coalesce("
        f"{marker_title('d.description', 'r.name_marker')}, {title_from_url('d.url')}, {title_from_url('d.image')}) END) "
        f"ELSE d.name END"
    )

    def t(c: str) -> str:
        return (
            f"CAST(CASE WHEN d.{c} IS NULL OR d.{c} = '' THEN (CASE WHEN {keep} THEN NULL ELSE 0 END) "
            f"ELSE {minutes('d.' + c)} END AS INTEGER)"
        )

    yld = "CASE WHEN " + keep + " THEN (CASE WHEN d.recipeYield IS NULL OR d.recipeYield = '' THEN NULL ELSE split_part(d.recipeYield, chr(10), 1) END) ELSE d.recipeYield END"
    return (
        f"SELECT {t('cookTime')} AS cookTime, {publish_date('d.datePublished')} AS datePublished, d.description, d.image, "
        f"d.ingredients, {name} AS name, {t('prepTime')} AS prepTime, {yld} AS recipeYield, d.url "
        f"FROM recipe_dump d JOIN site_registry r ON {host('d.url')} = r.host {where}"
    )


def dedup_changes() -> str:
    return "SELECT * FROM recipe_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1"


def state_after_each_event(where: str = "") -> str:
    """Every url's state after each of its deduplicated events, applied one by one (DuckDB)."""
    fields = ["cookTime", "datePublished", "description", "image", "ingredients", "name", "prepTime", "recipeYield"]

    def step(prev: str) -> str:
        return ", ".join(
            f"CASE e.change_type WHEN 'create' THEN e.payload.{f} WHEN 'update' THEN coalesce(e.payload.{f}, {prev}{f}) ELSE NULL END AS {f}"
            for f in fields
        )

    first = ", ".join(
        f"CASE e.change_type WHEN 'create' THEN e.payload.{f} WHEN 'update' THEN e.payload.{f} ELSE NULL END AS {f}"
        for f in fields
    )
    return f"""
    WITH RECURSIVE ev AS (
      SELECT *, row_number() OVER (PARTITION BY url ORDER BY changed_at, event_id) AS rn
      FROM ({dedup_changes()}) x {where}
    ),
    st AS (
      SELECT e.url, e.rn, e.event_id, e.changed_at, e.change_type <> 'delete' AS present, {first}
      FROM ev e WHERE e.rn = 1
      UNION ALL
      SELECT e.url, e.rn, e.event_id, e.changed_at, e.change_type <> 'delete' AS present, {step('s.')}
      FROM st s JOIN ev e ON e.url = s.url AND e.rn = s.rn + 1
    )
    SELECT * FROM st
    """
