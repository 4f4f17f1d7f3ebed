"""Repair the structure of conversations: the cheapest edits that make turns alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. Turns are kept (K), given the other speaker's role (R), deleted (D), or inserted
without text (I).

1. Each turn becomes one symbol for its role and fault, each conversation a string of them.
2. Pairs of symbols that stand together most often become rules of a grammar that all
   conversations share, and pairs of these again. Spark counts the pairs; only the counts of
   pairs, of which there are few, reach the driver.
3. Each rule has a table: from each place in the pattern to each other, the least cost and the
   edits that bring it about. It follows from the tables of the rule's two parts.
4. A conversation's edits come from the tables of the few symbols that are left of it, and are
   applied to its texts in one sorted pass that holds no conversation as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from rentlens.llm.rows import map_rows

RE_ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: More rules shorten the strings further; they never change a result.
RULES = 96
#: Turns of a conversation that make one string; a longer one is several.
TURNS_AT_ONCE = 1024
#: Places in the pattern: before the first turn, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where the pattern may go on with a user's turn, and where it may end with how many turns inserted.
BEFORE_USER, ENDINGS = (START, SYSTEM, ASSISTANT), {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: One table row: for each place reached, the cost, the rank of the edits among those of the
#: other places, and the edits as a nested pair.
Reached = dict[int, tuple[int, int, object]]


def symbol_table(symbol: str) -> dict[int, Reached]:
    """The table of one turn. s, u, a and o stand for its role, capitals for truncated texts, x for one to delete."""
    role, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    table = {}
    for start in range(4):
        options, place, inserted = [], start, 0
        while inserted < 3:
            edits, cost = "I" * inserted, INSERT * inserted
            options.append((cost + DELETE, edits + "D", place))
            if role != "x":
                following = USER if place in BEFORE_USER else ASSISTANT
                options.append((cost + RE_ROLE + extra, edits + "R", following))
                if role == "s" and place == START:
                    options.append((cost + extra, edits + "K", SYSTEM))
                elif role == {USER: "u", ASSISTANT: "a"}[following]:
                    options.append((cost + extra, edits + "K", following))
            place, inserted = USER if place in BEFORE_USER else ASSISTANT, inserted + 1
        best = {}
        for cost, edits, place in sorted(options):
            best.setdefault(place, (cost, edits, edits))
        table[start] = _ranked(best)
    return table


def _ranked(best: dict[int, tuple]) -> Reached:
    order = sorted(best, key=lambda place: best[place][1])
    return {place: (best[place][0], rank, best[place][2]) for rank, place in enumerate(order)}


def follow(reached: Reached, table: dict[int, Reached]) -> Reached:
    """What is reached after one more symbol or rule: the least cost, and of equal ones the least edits.

    Edits that lead to different places differ before either ends, as each ends with a turn's own
    edit. So their ranks decide, and the edits need not be written out to compare them."""
    best = {}
    for between, (cost, rank, edits) in reached.items():
        for place, (more, later_rank, later) in table[between].items():
            option = (cost + more, (rank, later_rank), (edits, later))
            if place not in best or option[:2] < best[place][:2]:
                best[place] = option
    return _ranked(best)


def _written(edits: object) -> str:
    parts, waiting = [], [edits]
    while waiting:
        edits = waiting.pop()
        if isinstance(edits, str):
            parts.append(edits)
        else:
            waiting += edits
    return "".join(reversed(parts))


class Grammar:
    """Rules, each a pair of symbols and the new symbol for it, and the table of every symbol."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.tables = {symbol: symbol_table(symbol) for symbol in "xsuaoSUAO"}
        for (left, right), made in rules:
            self.tables[made] = {place: follow(reached, self.tables[right])
                                 for place, reached in self.tables[left].items()}
        self.shorten = lru_cache(1 << 16)(self._shorten)
        self.repair_short = lru_cache(1 << 16)(lambda symbols: self._repair([symbols]))

    def _shorten(self, symbols: str) -> str:
        for pair, made in self.rules:
            symbols = symbols.replace(pair, made)
        return symbols

    def _repair(self, strings: Iterable[str]) -> tuple[int, str]:
        reached: Reached = {START: (0, 0, "")}
        for symbols in strings:
            for symbol in self.shorten(symbols):
                reached = follow(reached, self.tables[symbol])
        cost, _, place = min((cost + INSERT * ENDINGS[place], rank, place)
                             for place, (cost, rank, _) in reached.items())
        return cost, _written(reached[place][2]) + "I" * ENDINGS[place]

    def repair(self, strings: list[str]) -> tuple[int, str]:
        """The least cost of a conversation, given as strings in order, and its edits."""
        return self.repair_short(strings[0]) if len(strings) == 1 else self._repair(strings)


def learn_rules(strings: DataFrame, most: int = RULES) -> list[tuple[str, str]]:
    """Rules for the pairs of symbols that stand together most often in the column symbols.

    Each round makes rules of the most frequent pairs that share no symbol, so that they can
    all be replaced at once, and goes on with the shortened strings."""
    distinct = strings.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    symbols, rules, names = F.col("symbols"), [], map(chr, count(0xE000))
    while len(rules) < most:
        pairs = distinct.select("n", symbols.alias("s")).where("length(s) > 1").select("n", F.explode(
            F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda at: F.substring("s", at, F.lit(2)))).alias("pair"))
        counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").collect()
        used: set[str] = set()
        for pair in (row.pair for row in counts):
            if used.isdisjoint(pair) and len(rules) < most:
                used.update(pair)
                rules.append((pair, next(names)))
                symbols = F.replace(symbols, F.lit(pair), F.lit(rules[-1][1]))
        if not counts:
            break
    return rules


def _in_order(conv_col: str) -> list[Column]:
    return [F.col(conv_col), F.asc_nulls_first("turn"), F.col("role"), F.col("text_key")]


def _rows(turns: DataFrame, conv_col: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col(conv_col), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("text_key"))


def find_faults(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Each conversation in strings of at most TURNS_AT_ONCE turns, with its faults counted.

    Returns conv_id, part (from 0), symbols, the lowest, highest and number of turn numbers, and how
    many turns are blank, duplicate, truncated, or illegal after the one before. Texts are not moved."""
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = _rows(turns, conv_col).select(
        conv_col, "turn", "role", "text_key", F.substring("role", 1, 1).alias("initial"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    ordered = Window.partitionBy(conv_col).orderBy(*_in_order(conv_col)[1:])
    same = Window.partitionBy(conv_col, "role", "text_key").orderBy("place")
    rows = (rows.withColumns({
        "place": F.row_number().over(ordered) - 1,
        "illegal": ~F.concat(F.lag("initial").over(ordered), "initial").isin("su", "ua", "au"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered))})
        .withColumn("duplicate", ~F.col("blank") & (F.row_number().over(same) > 1))
        .withColumn("truncated", F.expr("truncated AND NOT blank AND NOT duplicate")))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.expr("blank OR duplicate"), "x").when(F.col("truncated"), F.upper(role)).otherwise(role)
    parts = rows.groupBy(conv_col, F.floor(F.col("place") / TURNS_AT_ONCE).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))).alias("symbols"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new_turn").alias("turns"),
        *(F.count_if(fault).alias(fault) for fault in ("blank", "duplicate", "truncated", "illegal")))
    return parts.withColumn("symbols", F.array_join("symbols.symbol", ""))


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", most_rules: int = RULES) -> DataFrame:
    """The cheapest edits of every conversation.

    turns has a conversation's id, turn, role and text. Turns are taken by number, those without one
    first, equal numbers by role and text. A turn's first fault counts: blank (no text but white
    space), duplicate (role and text as of an earlier turn), truncated (its text ends without . ! or
    ?). Blank and duplicate turns must go; each truncated one that stays costs extra. A NULL role is
    none of the three; a NULL text is blank.

    Returns one row per conversation, NULL ids being one: its id, gaps (missing turn numbers), blank,
    duplicate, truncated and illegal (pairs of neighbours that may not follow each other), cost, and
    audit: the edits' letters in order, of equally cheap ones the first in the alphabet.
    """
    parts = find_faults(turns, conv_col).checkpoint()
    rules = learn_rules(parts, most_rules)
    faults = ["blank", "duplicate", "truncated", "illegal"]

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        grammar = Grammar(rules)
        for conv, group in groupby(rows, key=lambda row: row[0]):
            _, strings, lows, highs, new_turns, *counts = zip(*group)
            lows, highs = ([turn for turn in turns if turn is not None] for turns in (lows, highs))
            gaps = max(highs) - min(lows) + 1 - sum(new_turns) if lows else 0
            yield conv, gaps, *map(sum, counts), *grammar.repair(strings)

    result = T.StructType([parts.schema[conv_col]] + T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields)
    ordered = parts.repartition(conv_col).sortWithinPartitions(conv_col, "part")
    return map_rows(ordered.select(conv_col, "symbols", "low", "high", "turns", *faults), repair, result)


def _apply(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each turn of a repaired conversation."""
    place = START
    for edit in audit:
        role, text = next(turns)[-2:] if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K" and place == START and role[:1] == "s":
            place = SYSTEM
        else:
            place = USER if place in BEFORE_USER else ASSISTANT
            if edit != "K":
                role = "user" if place == USER else "assistant"
        yield edit, role, text


def _with_audits(turns: DataFrame, plans: DataFrame, conv_col: str) -> DataFrame:
    """Each conversation's audit, then its turns in order; all of one conversation in one partition."""
    rows = plans.select(conv_col, "audit").unionByName(_rows(turns, conv_col), allowMissingColumns=True)
    return rows.repartition(conv_col).sortWithinPartitions(
        F.col(conv_col), F.col("audit").isNull(), *_in_order(conv_col)[1:]).select(conv_col, "audit", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The turns of all repaired conversations: id, turn (from 0), role, text and edit (K, R or I).

    plans is the result of plan_repairs for the same turns."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=lambda row: row[0]):
            for turn, (edit, role, text) in enumerate(_apply(next(group)[1], group)):
                yield conv, turn, role, text, edit

    result = T.StructType([plans.schema[conv_col]] + T.StructType.fromDDL(
        "turn long, role string, text string, edit string").fields)
    return map_rows(_with_audits(turns, plans, conv_col), run, result)


def repaired_digests(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """A fingerprint of every repaired conversation, to compare versions of a corpus.

    Returns the columns of plans and repaired_sha256, the digest of the repaired turns as role:text,
    one to a line."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=lambda row: row[0]):
            digest, start = sha256(), ""
            for _, role, text in _apply(next(group)[1], group):
                digest.update(f"{start}{role}:{text}".encode())
                start = "\n"
            yield conv, digest.hexdigest()

    result = T.StructType([plans.schema[conv_col]] + T.StructType.fromDDL("repaired_sha256 string").fields)
    digests = map_rows(_with_audits(turns, plans, conv_col), run, result).withColumnRenamed(conv_col, "__id")
    return plans.join(digests, plans[conv_col].eqNullSafe(digests["__id"])).drop("__id")
