"""Stop words. A text's stop word ratio distinguishes prose from menus, labels and lists."""

#: The most common articles, pronouns, prepositions, conjunctions and auxiliaries in each language.
_BY_LANGUAGE = {
    "English": """
        a about after all an and are as at be been but by can for from had has have he her his i if
        in is it its not of on or our she so that the their there they this to was we were what when
        which who will with would you""",
    "French": """
        à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou
        par pas plus pour que qui sa se ses son sont sur un une vous""",
    "German": """
        aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für
        hat ich im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu""",
    "Spanish": """
        a al como con de del el ella en es esta este fue ha la las le lo los más no o para pero por
        que se si sin sobre son su sus un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
