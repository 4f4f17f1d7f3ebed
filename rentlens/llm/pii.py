"""Find personal data: patterns propose spans, checksums confirm them, context sets the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rentlens.llm.spans import digits_of, find_all, in_order, passes_luhn, passes_mod_97

# A run of the characters before "@" is tried once, from its start or from where the last match
# ended, so that long runs take linear time. Possessive quantifiers keep matching from recursing.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: The countries that issue international account numbers, by the length of theirs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
# The length is fixed, so that a word or number after the account number is not taken for a part of it.
IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()) + r")(?![A-Za-z0-9])"

#: The score of a confirmed span on its own, and the words before it that raise the score.
SCORES = {
    "email": (0.8, r"(?i)\b(?:e-?mail|mail|contact|write to)\b"),
    "ip": (0.5, r"(?i)\b(?:ip|host|server|login|from)\b"),
    "card": (0.7, r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b"),
    "phone": (0.6, r"(?i)\b(?:phone|tel|mobile|call|fax)\b"),
    "iban": (0.8, r"(?i)\b(?:iban|account|bank|transfer)\b"),
}
CONTEXT_BONUS = 0.2


def _proposed(text: Column) -> dict[str, Column]:
    def digits_between(span: Column, least: int, most: int) -> Column:
        return F.length(digits_of(span["found"])).between(least, most)

    return {
        "email": find_all(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(find_all(text, IP), lambda s: s["found"].rlike(IP_IN_RANGE)),
        "card": F.filter(find_all(text, CARD), lambda s: F.when(
            digits_between(s, 12, 19), passes_luhn(digits_of(s["found"]))).otherwise(False)),
        "phone": F.filter(find_all(text, PHONE, F.contains(text, F.lit("+"))),
                          lambda s: digits_between(s, 9, 15)),
        "iban": F.filter(find_all(text, IBAN),
                         lambda s: passes_mod_97(F.regexp_replace(s["found"], " ", ""))),
    }


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text: one row per document with its id and an array, findings.

    A finding has kind (email, ip, card, phone, iban), start and end in characters, the text
    found, and a score from 0 to 1, higher when words such as "phone" stand just before it.
    Card numbers must pass the Luhn check and account numbers the mod-97 check. Kinds may
    overlap. NULL and empty texts have no findings; repeated rows each get theirs. Everything
    runs in the scan's own tasks, without a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col), in_order(_proposed(text)).alias("__found"))

    def scored(span: Column) -> Column:
        score = F.lit(0.0)
        for kind, (alone, context) in SCORES.items():
            near = F.when(span["before"].rlike(context), CONTEXT_BONUS).otherwise(0.0)
            score = F.when(span["kind"] == kind, F.lit(alone) + near).otherwise(score)
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["found"].alias("found"), score.alias("score"))

    return found.select(id_col, F.transform("__found", scored).alias("findings"))
