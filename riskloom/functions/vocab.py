"""Fixed vocabularies of the news triage and name resolution rules.

These values define the labels a reply may carry and the words the default
rule backend looks for. They are part of the data contract, so they are kept
together here in their natural order.
"""

from __future__ import annotations

# The eight market asset labels a headline can be tagged with, in contract order.
ASSET_LABELS = [
    "Eurostoxx50",
    "VSTOXX",
    "Bund_Futures",
    "DAX",
    "CAC40",
    "EUR_USD",
    "Oil",
    "iTraxx_Europe",
]

# Sentinels: 'None' = relevant but no asset named, 'N/A' = asset step skipped.
NO_ASSET = "None"
SKIPPED = "N/A"

# Every string an asset reply may legally hold.
ASSET_REPLY_VOCAB = ASSET_LABELS + [NO_ASSET]

# Whole-word aliases per asset label, as regular expressions over lower-cased
# text. "x ?y" means an optional single space between x and y.
ASSET_ALIASES = {
    "Eurostoxx50": "euro ?stoxx(?: ?50)?",
    "VSTOXX": "vstoxx|volatility",
    "Bund_Futures": "bunds?|german bonds?",
    "DAX": "dax",
    "CAC40": "cac ?40",
    "EUR_USD": "eurusd|eur/usd|eur_usd",
    "Oil": "oil|brent|crude",
    "iTraxx_Europe": "itraxx|cds|credit derivatives?",
}

# Market-risk topic words that make a headline relevant besides asset aliases.
TOPIC_TERMS = [
    "index", "indices", "stock", "stocks", "shares", "bond", "bonds",
    "yield", "yields", "spread", "spreads", "inflation", "gdp", "unemployment",
    "manufacturing", "ecb", "central bank", "interest rate", "interest rates",
    "earnings", "profit warning", "geopolitical", "sanctions", "tariff",
    "tariffs", "bank", "banks", "credit", "liquidity",
]

# Position types a clean position may carry.
EXPOSURE_TYPES = ["Long", "Short", "Long Vol", "Short Vol"]

# Trailing legal-form words ignored when comparing company name cores.
LEGAL_WORDS = ["inc", "llc", "ltd", "plc", "corp", "co", "company", "group"]

# Outcomes of name resolution that are not a candidate name.
NO_CANDIDATES = "no_candidates"
NO_MATCHING = "no_matching"
ERROR = "error"
NO_CANDIDATES_REASON = "No candidates found via similarity search"
