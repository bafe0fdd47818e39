"""Publisher constants: the values each adapter stamps and the lookups it uses.

These are data, not logic. A deployment with other file names or codes passes
its own values to the adapters; these are the defaults.
"""

from __future__ import annotations

# Texts a spreadsheet or CSV reader treats as null when they are a whole cell.
READER_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Whole-value, case-sensitive missing-data codes used by the publishers.
MISSING_CODES = ("D", "N/A", "..", "N/D", "-", "", "o", "n")

# Survey answers that carry a number as well as their text.
ANSWER_VALUES = {"Yes": 1.0, "No": 0.0}

# Development-indicator codes kept from the wide dump.
DEV_INDICATOR_CODES = (
    "FS.AST.DOMS.GD.ZS",
    "FB.BNK.CAPA.ZS",
    "FD.RES.LIQU.AS.ZS",
    "GC.TAX.TOTL.GD.ZS",
    "IQ.CPA.PUBS.XQ",
    "IQ.CPA.PADM.XQ",
    "FX.OWN.TOTL.YG.ZS",
    "FX.OWN.TOTL.OL.ZS",
    "CM.MKT.LCAP.CD",
    "NY.GDP.MKTP.CD",
    "DT.NFL.BOND.CD",
    "BN.RES.INCL.CD",
    "DT.DOD.DSTC.CD",
    "CC.EST",
)

# Labels of the six governance indicator codes.
GOVERNANCE_LABELS = {
    "va": "Voice and Accountability",
    "pv": "Political Stability and Absence of Violence/Terrorism",
    "ge": "Government Effectiveness",
    "rq": "Regulatory Quality",
    "rl": "Rule of Law",
    "cc": "Control of Corruption",
}

# Survey country names that the alias table may not know, with their codes.
SURVEY_FALLBACK_CODES = {
    "Cook Islands": "COK",
    "Montserrat": "MSR",
    "Republika Srpska": "BIH",
    "São Tomé and Príncipe": "STP",
    "Taiwan": "TWN",
    "Vietnam": "VNM",
}

# Country code the publishers' own build gives every unresolved name.
LEGACY_DEFAULT_COUNTRY = "VNM"

# Workbook name prefixes of the four spreadsheet families.
SURVEY_PREFIX = "revenue survey"
TRADE_GAP_PREFIX = "trade gap estimates"
ASSESSMENT_PREFIX = "pfm assessments"
TAX_EFFORT_PREFIX = "tax effort and buoyancy"

# Constants stamped on each source's rows.
SURVEY_SOURCE = "ISORA"
WORLD_BANK_SOURCE = "World Bank"
ASSESSMENT_COLLECTION = "PEFA"
TAX_GAP_DATABASE = "WB_TAX CPACITY AND GAP.xlsx"
TAX_GAP_COLLECTION = "TAXGAP"
DEV_INDICATOR_DATABASE = "WDI"
DEV_INDICATOR_COLLECTION = "WDI"
GOVERNANCE_DATABASE = "wgidataset.xlsx"
GOVERNANCE_COLLECTION = "WGI"
TRADE_GAP_SOURCE = "GFI"
TAX_EFFORT_SOURCE = "USAID"
TAX_EFFORT_DATABASE = "Collecting Taxes Database (CTD)"
TAX_EFFORT_CODE_PREFIX = "USAID.CTD."
SECRECY_SOURCE = "TJN"
SECRECY_DATABASE = "Financial Secrecy Index (FSI)"
SEIZURE_SOURCE = "UNODC"
SEIZURE_DATABASE = "Drug prices & seizures"
SEIZURE_CODE = "UNODC.DPS.losses"
SEIZURE_LABEL = (
    "Monetary losses (in USD) to drug sales. Amount of drugs seized in kilograms "
    "multiplied by the drug price in kilograms. Excludes all seizures not measured "
    "in grams or kilograms."
)

# Price units and their factor to a per-kilogram price.
GRAM_UNIT = "Grams"
KILOGRAM_UNIT = "Kilograms"
GRAMS_PER_KILOGRAM = 1000.0

# Assessment workbook layout: header names and the year columns.
ASSESSMENT_YEARS = tuple(str(y) for y in range(2005, 2022))
TAX_EFFORT_MEASURE_COLUMNS = (4, 23)  # first and last 1-based measure column
SECRECY_MEASURE_COUNT = 18
