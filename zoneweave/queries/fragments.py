"""Common table expressions shared by the DuckDB reference queries."""

from zoneweave.domain import DIMENSIONS

AGE_BANDS = "('0-17', '18-44', '45-64', '65-84', '85+')"
QUINTILE_COLUMNS = (
    "residential_instability, material_deprivation, dependency, ethnic_concentration"
)


def unpivot_dimensions_sql(
    source: str, suffix: str = "", value_col: str = "quintile"
) -> str:
    """Build SQL that unpivots ``source`` by dimension, with each dimension's value in ``value_col``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS dimension, {column}{suffix} AS {value_col} FROM {source}"
        for column, name in DIMENSIONS.items()
    )


def parse_numeric_sql(text_expr: str) -> str:
    """Build a SQL expression that casts a plain decimal string to a double, null for other values."""
    return (
        rf"CASE WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *') "
        f"THEN TRY_CAST({text_expr} AS DOUBLE) END"
    )


def age_band_sql(age_expr: str) -> str:
    """Build a SQL expression that maps a numeric age to its band, null if no band matches."""
    return f"""
    CASE WHEN {age_expr} BETWEEN 0 AND 17 THEN '0-17' WHEN {age_expr} BETWEEN 18 AND 44 THEN '18-44'
         WHEN {age_expr} BETWEEN 45 AND 64 THEN '45-64' WHEN {age_expr} BETWEEN 65 AND 84 THEN '65-84'
         WHEN {age_expr} >= 85 THEN '85+' END"""


DIMENSIONS_CTE = """
dimensions(dimension) AS (
    VALUES ('Residential_Instability'), ('Material_Deprivation'), ('Dependency'),
           ('Ethnic_Concentration'))"""

STUDY_ZONES_SUBQUERY = "(SELECT fsa FROM catchment_zones WHERE catchment = 'study')"

CATCHMENT_ZONES_CTE = "listed AS (SELECT DISTINCT catchment, fsa FROM catchment_zones)"

UNIT_POP_CTE = "unit_pop AS (SELECT da_id, sum(pop)::BIGINT AS pop FROM area_population GROUP BY da_id)"

CROSSWALK_CTE = """
crosswalk AS (
    SELECT da_id, fsa, n, unit_n, n / unit_n AS weight
    FROM (SELECT da_id, fsa, count(*) AS n FROM postal_codes WHERE fsa IS NOT NULL GROUP BY ALL)
    JOIN (SELECT da_id, count(*) AS unit_n FROM postal_codes GROUP BY ALL) USING (da_id))"""

DOMINANT_CTE = f"""{CROSSWALK_CTE},
dominant AS (
    SELECT da_id, fsa AS dominant_fsa, weight, count(*) OVER (PARTITION BY da_id, n) > 1 AS tied
    FROM crosswalk QUALIFY row_number() OVER (PARTITION BY da_id ORDER BY n DESC, fsa) = 1)"""

MERGED_CTE = f"""{DOMINANT_CTE},
merged AS (SELECT * FROM area_index JOIN area_population USING (da_id)),
base AS (
    SELECT merged.*, dominant_fsa FROM merged JOIN dominant USING (da_id) WHERE pop IS NOT NULL),
allocated AS (
    SELECT merged.*, fsa, weight, pop * weight AS allocated_population
    FROM merged JOIN crosswalk USING (da_id))"""

UNAMBIGUOUS_QUINTILES_CTE = f"""
settled AS (
    SELECT da_id, dimension, min(quintile) AS quintile FROM ({unpivot_dimensions_sql("area_index")})
    WHERE quintile BETWEEN 1 AND 5 GROUP BY ALL HAVING count(DISTINCT quintile) = 1)"""

METHODS_CTE = f"""{MERGED_CTE},
dominant_cells AS (
    SELECT dimension, dominant_fsa AS fsa, quintile, count(*) AS da_count,
           sum(pop)::BIGINT AS population
    FROM ({unpivot_dimensions_sql("base")}) WHERE quintile IS NOT NULL GROUP BY ALL),
dominant_totals AS (
    SELECT dominant_fsa AS fsa, count(*) AS total_das, sum(pop)::BIGINT AS total_population
    FROM base GROUP BY ALL),
a1 AS (
    SELECT dimension, fsa, quintile, da_count, total_das, da_count / total_das AS da_proportion,
           da_count / total_das * 100 AS da_percentage
    FROM dominant_cells JOIN dominant_totals USING (fsa)),
a2 AS (
    SELECT dimension, fsa, quintile, population, total_population,
           population / nullif(total_population, 0) * 100 AS pop_percentage
    FROM dominant_cells JOIN dominant_totals USING (fsa)),
a3 AS (
    SELECT dimension, fsa, quintile, allocated_population, total_population,
           allocated_population / nullif(total_population, 0) * 100 AS pop_percentage
    FROM (SELECT dimension, fsa, quintile,
                 coalesce(sum(allocated_population), 0) AS allocated_population
          FROM ({unpivot_dimensions_sql("allocated")}) WHERE quintile IS NOT NULL GROUP BY ALL)
    JOIN (SELECT fsa, coalesce(sum(allocated_population), 0) AS total_population
          FROM allocated GROUP BY ALL) USING (fsa))"""

HARMONIZED_CTE = f"""
harmonized AS (
    SELECT proj_year, region_name, age_group, sex, sum(pop)::BIGINT AS pop
    FROM (SELECT proj_year, region_name, pop, CASE sex WHEN 'W' THEN 'F' ELSE sex END AS sex,
                 coalesce({age_band_sql(parse_numeric_sql("age_group"))}, age_group) AS age_group
          FROM region_projections WHERE COLUMNS(*) IS NOT NULL)
    WHERE sex IN ('M', 'F') AND age_group IN {AGE_BANDS} GROUP BY ALL)"""

PREPARED_CTE = """
prepared AS (
    SELECT da_id, region_short, age_group, sex, pop
    FROM area_baseline JOIN region_prefixes ON left(da_id, 4) = id_prefix
    WHERE age_group IS NOT NULL AND pop IS NOT NULL AND sex IN ('M', 'F'))"""

SHARES_CTE = f"""{PREPARED_CTE},
shares AS (
    SELECT prepared.*,
           sum(pop) OVER (PARTITION BY region_short, age_group, sex)::BIGINT AS baseline_region_pop,
           control_pop, pop / nullif(control_pop, 0) AS share
    FROM prepared LEFT JOIN control_totals USING (region_short, age_group, sex))"""

REGIONAL_CTE = f"""{HARMONIZED_CTE},
regional AS (
    SELECT proj_year, region_name, age_group, sex, pop AS regional_pop, region_short
    FROM harmonized LEFT JOIN region_prefixes USING (region_name))"""

UNIT_PROJECTION_CTE = f"""{REGIONAL_CTE}, {SHARES_CTE},
unit_projection AS (
    SELECT regional.*, da_id, share, regional_pop * share AS projected_pop
    FROM regional LEFT JOIN shares USING (region_short, age_group, sex)),
projected AS (SELECT * FROM unit_projection WHERE projected_pop IS NOT NULL)"""

CENSUS_CTE = """
latest AS (
    SELECT dataset, geo_level, geo_id, vector_code,
           CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value, pulled_at
    FROM census_values
    QUALIFY row_number() OVER (
        PARTITION BY dataset, geo_level, geo_id, vector_code ORDER BY pulled_at DESC) = 1),
cells AS (SELECT * FROM latest WHERE dataset = 'CA21' AND geo_level = 'DA'),
unit_values AS (
    SELECT geo_id AS da_id, vector_code, obs_value FROM cells WHERE obs_value IS NOT NULL)"""

CHANGES_CTE = """
valid AS (
    SELECT DISTINCT * FROM postal_changes
    WHERE postal_code IS NOT NULL AND change_kind IN ('add', 'move', 'retire')),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY postal_code ORDER BY effective_at DESC, change_id DESC) = 1),
updated AS (
    SELECT postal_code, fsa, da_id, change_id FROM winners WHERE change_kind != 'retire'
    UNION ALL
    SELECT postal_code, fsa, da_id, NULL FROM postal_codes ANTI JOIN winners USING (postal_code))"""
