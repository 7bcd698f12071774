"""Plain and accented forms of names, so that spellings can be compared."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _words(letters: str, kinds: str) -> str:
    """The text with one space for each run of anything but digits and these kinds of characters."""
    kinds_of = ((c, unicodedata.category(c)) for c in letters)
    return " ".join("".join(c if kind[0] in kinds or kind == "Nd" else " " for c, kind in kinds_of).split())


def plain_form(name: str) -> str:
    letters = unicodedata.normalize("NFKD", name)
    return _words("".join(c for c in letters if unicodedata.category(c)[0] != "M").lower(), "L")


def accented_form(name: str) -> str:
    return unicodedata.normalize("NFC", _words(unicodedata.normalize("NFKD", name).lower(), "LM"))


def name_forms(name: Column | str) -> Column:
    """The forms in which a name is compared, a struct of

    - ``plain``: letters and digits in lower case without accents, one space between words;
    - ``accented``: the same with accents, however they were encoded.

    NULL gives empty forms.
    """

    @pandas_udf("plain string, accented string")
    def forms(names: pd.Series) -> pd.DataFrame:
        names = names.fillna("")
        return pd.DataFrame({"plain": names.map(plain_form), "accented": names.map(accented_form)})

    return forms(F.col(name) if isinstance(name, str) else name)
