"""Default study parameters for jobs and named queries."""

STUDY_CATCHMENT = "study"
STUDY_PROVINCE = "71"
COMPARED_DIMENSION = "Residential_Instability"

FIRST_PROJECTED_YEAR = 2023
LAST_PROJECTED_YEAR = 2051
# Population projections use July 1 as their reference date.
CROSSWALK_DATE = "2023-07-01"

# Units that span a regional border, with their population share in each region.
BORDER_UNITS = {
    "710200000002": {"Brindlemere": 0.125, "Quorrow": 0.875},
    "710200000003": {"Brindlemere": 0.028, "Quorrow": 0.972},
}

# Census variables as requested by planners, including one duplicate and one unknown code.
REQUESTED_VARIABLES = (*(f"v_{number}" for number in range(1, 43)), "v_7", "v_99")
# Draft version of the request, which also includes a code with a missing prefix.
DRAFT_VARIABLES = (*REQUESTED_VARIABLES, "27")

RESIDENTS_VARIABLE = "v_1"
HOMES_VARIABLE = "v_26"
INCOME_VARIABLE = "v_37"

# Numerator variable -> denominator variable for each rate in the census-based index.
MARGINALIZATION_RATES = {
    **{f"v_{number}": HOMES_VARIABLE for number in range(27, 31)},
    **{f"v_{number}": RESIDENTS_VARIABLE for number in range(31, 37)},
}
