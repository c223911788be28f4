"""Common names and titles by script and gender, used for both name detection and surrogate generation."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

FEMALE, MALE, FAMILY = "female", "male", "family"

TITLES = {
    FEMALE: "Frau Madam Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Herr Herrn Monsieur Mr Señor Sir Sr Господин господин Κύριος κύριος".split(),
    None: "Dr Mx Prof".split(),
}

# Regexes for phrases that introduce a person by name, and for family name particles.
INTRODUCTION = "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут|Patient:"
PARTICLE = "van de[nr]|van|von der|von|de la|del|de|di|da"


@dataclass(frozen=True)
class NamePool:
    """Names by role, letters and suffixes for generating synthetic names, and feminine family name suffixes."""

    names: dict[str, list[str]]
    consonants: str
    vowels: str
    endings: dict[str, list[str]]
    feminine_endings: dict[str, str]


NAME_POOLS = {
    "LATIN": NamePool(
        {
            FEMALE: """Aisha Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily
                Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
                María Marie Mary Monika Nancy Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan""".split(),
            MALE: """Ahmed Andreas Andrew Anthony Antonio Bob Carlos Charles Daniel David Diego François George Hans
                Henry Jacques James Javier John Jorge José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel
                Mohammed Nicolas Omar Pablo Paul Pedro Peter Pierre Richard Robert Stefan Thomas William""".split(),
            FAMILY: """Adler Becker Bennett Carter Castillo Dubois Duran Ellis Fischer Foster Garnier Hartmann Hayes
                Ibarra Keller Lambert Molina Moreau Navarro Novak Ortega Porter Reed Rossi Vidal Vogel Walsh""".split(),
        },
        consonants="bdklmnrstv",
        vowels="aeio",
        endings={
            FEMALE: ["la", "na", "ra"],
            MALE: ["mir", "no", "rik"],
            FAMILY: ["ley", "ner", "son"],
        },
        feminine_endings={},
    ),
    "CYRILLIC": NamePool(
        {
            FEMALE: "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
            MALE: "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
            FAMILY: "Белов Волков Зайцев Козлов Лебедев Морозов Никитин Новиков Орлов Соколов Фомин Фролов".split(),
        },
        consonants="бвдклмнрст",
        vowels="аеио",
        endings={
            FEMALE: ["ла", "на", "ра"],
            MALE: ["мир", "слав", "тон"],
            FAMILY: ["ков", "лин", "рев"],
        },
        feminine_endings={
            "ов": "ова",
            "ев": "ева",
            "ёв": "ёва",
            "ин": "ина",
            "кий": "кая",
        },
    ),
    "GREEK": NamePool(
        {
            FEMALE: "Αγγελική Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
            MALE: "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Πέτρος Χρήστος".split(),
            FAMILY: "Αλεξίου Αντωνίου Βασιλείου Γεωργίου Δημητρίου Ιωάννου Νικολάου Οικονόμου".split(),
        },
        consonants="βδκλμνρστ",
        vowels="αειο",
        endings={
            FEMALE: ["λία", "νία", "ρία"],
            MALE: ["λής", "νός", "ράς"],
            FAMILY: ["λίου", "νίου", "ρίου"],
        },
        feminine_endings={},
    ),
}

GENDERS = {
    name: role
    for pool in NAME_POOLS.values()
    for role in (FEMALE, MALE)
    for name in pool.names[role]
}


def detect_script(name: str) -> str:
    """Return the script of a name's first letter, taken from its Unicode character name."""
    return unicodedata.name(name[0], "UNKNOWN").split()[0]


def inflect_family_name(name: str, feminine: bool) -> str:
    """Return the feminine or base form of a family name, if its script distinguishes them."""
    pool = NAME_POOLS.get(detect_script(name))
    for base_suffix, feminine_suffix in pool.feminine_endings.items() if pool else ():
        old, new = (
            (base_suffix, feminine_suffix)
            if feminine
            else (feminine_suffix, base_suffix)
        )
        if name.endswith(old):
            return name.removesuffix(old) + new
    return name
