"""Surrogates for personal data and secrets found in text.

Each detected entity is replaced by another of its type and form: digits stay
digits, vowels stay vowels, separators, title, country code and top-level
domain stay as they are, given names stay within their gender and script, IP
addresses stay valid and cards keep passing (or failing) their check digit.

A surrogate is a keyed permutation of the entity within its form: one half of
its symbols is shifted by a keyed hash of the other half, then the other way
round. That can be undone with the key, so two entities of one form never get
the same surrogate, and one entity gets the same surrogate in every document,
however it is punctuated. ``shared_surrogates`` checks that on a corpus. Where a text
names a person again without the title, the names get the same surrogates there.
Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import as_row, let

#: Titles that introduce a person's name.
TITLES = ("Mr", "Mister", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Sir", "господин", "г-н",
          "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Dame",
          "госпожа", "г-жа", "Mx", "Dr", "Dra", "Doctor", "Doctora", "Docteur", "Doktor", "Prof", "Professor", "Professeur",
          "Profesor", "Profesora", "Rev", "Reverend", "доктор", "профессор")
#: Given names that are exchanged within their list: one list per gender and script.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Paul", "Peter", "Martin", "Lukas", "Jonas",
     "Pierre", "Louis", "Carlos", "Javier", "Miguel", "Hans", "Felix", "Simon"),
    ("Mary", "Anna", "Linda", "Sarah", "Laura", "Emma", "Julia", "Sophie", "Marie", "Claire", "Lucia", "Elena",
     "Carmen", "Isabel", "Ursula", "Greta", "Alice", "Nora", "Eva", "Clara"),
    ("Иван", "Пётр", "Сергей", "Алексей", "Дмитрий", "Николай", "Михаил", "Андрей"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана"),
)
#: Words behind a title that make it something else: a senior's job, a contest, an office, a building.
NO_NAMES = (
    "Account", "Accountant", "Accounts", "Administrator", "Advisor", "America", "Analyst", "Architect", "Assistant", "Associate",
    "Backend", "Business", "Cathedral", "Consultant", "Contest", "Coordinator", "Counsel", "Data", "Database", "Designer",
    "Developer", "Director", "Earth", "Editor", "Engineer", "Engineering", "Executive", "Finance", "Financial", "Frontend",
    "Hardware", "International", "Lead", "Leader", "Lecturer", "Legal", "Management", "Manager", "Marketing", "Member", "Network",
    "Nurse", "Officer", "Operations", "Partner", "Principal", "Product", "Program", "Programmer", "Project", "Quality", "Recruiter",
    "Research", "Researcher", "Sales", "Science", "Scientist", "Security", "Software", "Solutions", "Specialist", "Staff", "Strategy",
    "Supervisor", "Support", "System", "Systems", "Teacher", "Team", "Technical", "Technician", "Teen", "Tester", "USA", "Universe",
    "University", "Vice", "Web", "World", "Writer")
_FIRST = "".join(sorted({title[0] for title in TITLES}))  # looked for first, as most places have none of them
_TITLE = (f"(?=[{_FIRST}])(?<!Notre[\\s\\xa0-])(?:{'|'.join(TITLES)})\\.?[\\s\\xa0]++"
          f"(?!(?:{'|'.join(NO_NAMES)})(?![\\p{{L}}\\p{{M}}]))")
_LETTER = "[\\p{L}\\p{M}]"
#: Small words before a name's capital.
_SMALL = ("(?:(?:van|von|vom|zu|zum|zur|der|den|ter|ten|de|del|della|di|da|dos|du|la|las|los|le|bin|ibn|al|el|y)[ \\xa0])*+"
          "(?:[dl]['’])?")
#: One name with its small words, hyphens and apostrophes, and the initials before it.
_NAME = (f"(?:\\p{{Lu}}\\.(?:-|[\\s\\xa0])?(?={_SMALL}\\p{{Lu}}))*+"
         f"{_SMALL}\\p{{Lu}}{_LETTER}*(?:[-'’]\\p{{Lu}}{_LETTER}+)*+")
_OCTET = "(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)"
#: Entity types, in the order in which they are tried at each place in a text. Groups that may repeat without bound
#: keep what they took (``*+``): going back over it would need a stack as deep as a text is long.
PATTERNS = {
    # A name of over a hundred parts is taken whole, as it leaves no stack for finding where it should end.
    "email": "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:(?:\\.[A-Za-z0-9-]++){100}(?:\\.[A-Za-z0-9-]++)*+"
             "|(?:\\.[A-Za-z0-9-]+){0,99}\\.[A-Za-z]{2,})",
    "ip": f"(?<![\\d.])(?:{_OCTET}\\.){{3}}{_OCTET}(?!\\.?\\d)",
    "secret": "(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "access_key": "(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|(?:sk|pk|ghp|xox[bp])[-_][0-9A-Za-z_-]{20,})(?![0-9A-Za-z])",
    "iban": "(?<![0-9A-Za-z])[A-Z]{2}\\d{2}(?: ?\\d{4}){3,7}(?: ?\\d{1,3})?(?![0-9A-Za-z])",
    "card": "(?<![\\d+])\\d(?:[ -]?\\d){12,18}(?!\\d)",
    "phone": "(?:\\+\\d{1,3}[ .-]?(?:\\(\\d{1,4}\\)|\\d{1,4})(?:[ .-]?\\d{2,4}){2,4}"
             "|(?<!\\d)(?:\\(\\d{3}\\) ?|\\d{3}[ .-])\\d{3}[ .-]\\d{4})(?!\\d)",
    "national_id": "(?<!\\d)\\d{3}-\\d{2}-\\d{4}(?!\\d)",
    # A line may end behind the first name; further names stand in the same line.
    "person": f"(?<!\\p{{L}})(?:{_TITLE})++{_NAME}(?:[\\s\\xa0]{_NAME})?+"
              f"(?:[ \\xa0]{_NAME})*+",
}
ANY = "|".join(PATTERNS.values())
_ONE_NAME = f"(?<!{_LETTER})\\p{{Lu}}{_LETTER}*"
#: Every entity holds one of these, and few texts do, so the patterns run on those texts only.
HINT = f"[0-9@]|A[KS]IA|(?:sk|pk|ghp|xox[bp])[-_]|[a-f]{{32}}|[A-F]{{32}}|{_TITLE}"

#: Characters beyond which an entity's alphabets are only turned; a permutation takes time with the square of its length.
LONG = 1_000
#: Symbols that may stand for each other; upper case follows lower case, so case never changes a surrogate.
DIGITS = ("0123456789",)
HEX = (*DIGITS, "abcdef", "ABCDEF")
LETTERS = (*DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
NAME_LETTERS = tuple(form for letters in (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåæéèêëíìîïóòôöõøúùûü", "çñśšžźżčćďěňřťů",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь") for form in (letters, letters.upper()))


def _shift(values: Column, sizes: Column, key: str, turn: int, half: int) -> Column:
    """Shift every second value, from ``half`` on, by a keyed hash of the values between; never by 0."""
    others = F.filter(values, lambda v, i: i % 2 != half)
    digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(turn), F.array_join(others.cast("array<string>"), ",")), 256)
    return let(digest, lambda d: F.zip_with(
        F.transform(values, lambda v, i: F.struct(v.alias("v"), i.alias("i"))), sizes,
        lambda s, size: F.when((s["i"] % 2 != half) | (size < 2), s["v"]).otherwise(F.pmod(
            s["v"] + 1 + F.pmod(F.conv(F.substr(d, (s["i"] % 30) * 2 + 1, F.lit(4)), 16, 10).cast("int"), size - 1),
            size))))


def _permuted(values: Column, sizes: Column, key: str) -> Column:
    return let(let(values, lambda v: _shift(v, sizes, key, 1, 0)), lambda v: _shift(v, sizes, key, 2, 1))


def _turned(text: Column, alphabets: tuple[str, ...], key: str) -> Column:
    """``text`` with every alphabet turned by a step that the key fixes, which suits texts of any length."""
    steps = [1 + int(hashlib.sha256(f"{key}/{a.lower()}".encode()).hexdigest(), 16) % (len(a) - 1) for a in alphabets]
    return F.translate(text, "".join(alphabets), "".join(a[step:] + a[:step] for a, step in zip(alphabets, steps)))


def _exchanged(text: Column, alphabets: tuple[str, ...], key: str) -> Column:
    """``text`` with each symbol exchanged for one of its alphabet; other characters stay."""
    def place(c: Column) -> Column:
        found = F.lit(None).cast("struct<a:int,v:int,n:int>")
        for k, letters in reversed(list(enumerate(alphabets))):
            at = F.instr(F.lit(letters), c)
            found = F.when(at > 0, F.struct(F.lit(k).alias("a"), (at - 1).alias("v"), F.lit(len(letters)).alias("n"))
                           ).otherwise(found)
        return found

    sets = F.array(*map(F.lit, alphabets))
    chars = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, i, F.lit(1)))
    placed = F.transform(chars, lambda c: F.struct(c.alias("c"), place(c).alias("p")))

    def rebuilt(all_: Column) -> Column:
        symbols = F.filter(all_, lambda s: s["p"].isNotNull())
        new = _permuted(F.transform(symbols, lambda s: s["p"]["v"]), F.transform(symbols, lambda s: s["p"]["n"]), key)
        return let(new, lambda values: F.aggregate(
            all_, F.struct(F.lit("").alias("out"), F.lit(0).alias("k")),
            lambda acc, s: F.when(s["p"].isNull(), F.struct(F.concat(acc["out"], s["c"]).alias("out"), acc["k"].alias("k")))
            .otherwise(F.struct(F.concat(acc["out"], F.substr(F.get(sets, s["p"]["a"]), F.get(values, acc["k"]) + 1, F.lit(1)))
                                .alias("out"), (acc["k"] + 1).alias("k"))))["out"])

    return F.when(F.length(text) == 0, text).when(F.length(text) > LONG, _turned(text, alphabets, key)).otherwise(
        let(placed, rebuilt))


def _check_sum(digits: Column) -> Column:
    """Card check sum (double every second digit from the right, add up) of all digits but the last."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits) - 1),
                         lambda i: F.substr(F.reverse(digits), i + 1, F.lit(1)).cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0))


def _card(entity: Column, key: str) -> Column:
    """All digits but the last exchanged; the last keeps its distance from the right check digit."""
    head = F.substr(entity, F.lit(1), F.length(entity) - 1)
    bare = lambda s: F.regexp_replace(s, "\\D", "")
    new = _exchanged(head, DIGITS, key)
    last = let(new, lambda n: F.concat(n, F.pmod(
        F.right(entity, F.lit(1)).cast("int") + _check_sum(bare(entity)) - _check_sum(F.concat(bare(n), F.lit("0"))),
        F.lit(10)).cast("string")))
    return last


def _names(entity: Column, key: str) -> Column:
    """Each name of a person, ``old``, with its surrogate ``new``, in order; the small words between names aren't listed."""
    names = F.regexp_replace(entity, f"^(?:{_TITLE})++", "")
    family = F.regexp_extract(names, f"{_LETTER}+$", 0)
    given = F.regexp_extract(names, f"^(\\p{{Lu}}{_LETTER}+)[\\s\\xa0]", 1)
    step = F.conv(F.substr(F.sha2(F.concat(F.lit(f"{key}/given/"), F.lower(family)), 256), F.lit(1), F.lit(7)), 16, 10)

    def new(name: Column, last: Column) -> Column:
        ending = F.when((name == given) & ~last, F.right(name, F.lit(1))).otherwise("")  # it often tells the gender
        changed = F.concat(let(F.substr(name, F.lit(1), F.length(name) - F.length(ending)),
                               lambda n: _exchanged(n, NAME_LETTERS, key)), ending)
        for pool in GIVEN_NAMES:
            names_of = F.array(*map(F.lit, pool))
            at = F.array_position(names_of, name).cast("int")
            changed = F.when((at > 0) & ~last, F.get(names_of, F.pmod(
                at + F.pmod(step.cast("int"), F.lit(len(pool) - 1)), F.lit(len(pool))))).otherwise(changed)
        return changed

    return let(F.regexp_extract_all(names, F.lit(_ONE_NAME), F.lit(0)), lambda all_: F.transform(
        all_, lambda name, i: F.struct(name.alias("old"), new(name, i == F.size(all_) - 1).alias("new"))))


def _person(entity: Column, key: str) -> Column:
    title = F.regexp_extract(entity, f"^(?:{_TITLE})++", 0)
    gaps = F.split(F.regexp_replace(entity, f"^(?:{_TITLE})++", ""), _ONE_NAME, -1)
    return F.concat(title, F.array_join(F.zip_with(
        gaps, _names(entity, key), lambda gap, name: F.concat(gap, F.coalesce(name["new"], F.lit("")))), ""))


def _mentions(body: Column, key: str) -> Column:
    """The names, ``old`` and ``new``, that stand for a person anywhere in a text that introduces them by title."""
    persons = F.filter(F.regexp_extract_all(body, F.lit(ANY), F.lit(0)), lambda e: e.rlike(f"^(?:{PATTERNS['person']})$"))
    names = F.filter(F.flatten(F.transform(persons, lambda e: _names(e, key))), lambda n: F.length(n["old"]) > 1)
    capitals = lambda all_: F.transform(all_, lambda n: F.struct(F.upper(n["old"]).alias("old"), F.upper(n["new"]).alias("new")))
    return F.when(body.rlike(_TITLE), let(names, lambda all_: F.concat(all_, capitals(all_)))).otherwise(
        F.array().cast("array<struct<old:string,new:string>>"))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one detected entity."""
    def within(keep: str, alphabets: tuple[str, ...], tail: str = "$") -> Column:
        head, end = F.regexp_extract(entity, keep, 0), F.regexp_extract(entity, tail, 0)
        body = F.substr(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(end))
        return F.concat(head, let(body, lambda b: _exchanged(b, alphabets, key)), end)

    octets = F.split(entity, "\\.").cast("array<int>")
    is_ = lambda name: entity.rlike(f"^(?:{PATTERNS[name]})$")
    return (F.when(is_("email"), within("^", LETTERS, "\\.[A-Za-z]+$"))
            .when(is_("ip"), F.array_join(_permuted(octets, F.array(*[F.lit(256)] * 4), key).cast("array<string>"), "."))
            .when(is_("secret"), within("^", HEX))
            .when(is_("access_key"), within("^(?:A[KS]IA|[a-z]+[-_])", LETTERS))
            .when(is_("iban"), within("^[A-Z]{2}", DIGITS))
            .when(is_("card"), _card(entity, key))
            .when(is_("person"), _person(entity, key))
            .otherwise(within("^\\+\\d{1,3}(?=\\D)", DIGITS)))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace every personal detail and secret in the whole text of each document.

    ``key`` is the secret that fixes the surrogates. Returns ``doc`` (the
    input row), the arrays ``entities`` and ``surrogates`` in text order, and
    ``new_text``: null for a null text, the text itself if nothing was found.
    Names that a text repeats without a title are replaced, but not listed.
    """
    body = F.col(f"doc.`{text}`")
    none = F.array().cast("array<string>")

    def replaced(mentions: Column) -> Column:
        again = F.array_join(F.array_distinct(mentions["old"]), "|")
        pattern = F.when(F.size(mentions) == 0, F.lit(ANY)).otherwise(
            F.concat(F.lit(f"{ANY}|(?<!{_LETTER})(?:"), again, F.lit(f")(?!{_LETTER})")))
        same = lambda e: F.get(mentions["new"], F.array_position(mentions["old"], e).cast("int") - 1)
        whole = lambda sought, found: F.array_join(F.zip_with(
            F.split(body, sought, -1), found, lambda gap, e: F.concat(gap, F.coalesce(e["new"], F.lit("")))), "")

        def rebuilt(sought: Column) -> Column:
            each = F.transform(F.regexp_extract_all(body, sought, F.lit(0)), lambda e: let(same(e), lambda name: F.struct(
                e.alias("old"), F.coalesce(name, surrogate(e, key)).alias("new"), name.isNull().alias("listed"))))
            return let(each, lambda found: let(F.filter(found, lambda e: e["listed"]), lambda listed: F.struct(
                listed["old"].alias("entities"), listed["new"].alias("surrogates"),
                F.when(F.size(found) == 0, body).otherwise(whole(sought, found)).alias("new_text"))))

        return let(pattern, rebuilt)

    found = F.when(body.rlike(HINT), let(_mentions(body, key), replaced)).otherwise(
        F.struct(none.alias("entities"), none.alias("surrogates"), body.alias("new_text")))
    return docs.select(as_row(docs)).withColumn("found", found).select("doc", "found.*")


def shared_surrogates(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity; empty if distinctness holds.

    Entities count as one if they differ only in case and punctuation.
    """
    bare = lambda e: F.lower(F.regexp_replace(e, "[^\\p{L}\\p{N}@]", ""))
    pairs = replaced.select(F.explode(F.arrays_zip("entities", "surrogates")).alias("e")).select(
        bare(F.col("e.entities")).alias("entity"), bare(F.col("e.surrogates")).alias("surrogate")).distinct()
    return pairs.groupBy("surrogate").agg(F.count("*").alias("n_entities")).where("n_entities > 1")
