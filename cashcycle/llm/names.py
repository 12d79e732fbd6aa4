"""Given names by script and gender, plus letters and suffixes for generating synthetic names."""

from dataclasses import dataclass

# Opposite signs, so the mean over a name's occurrences indicates its predominant gender.
FEMALE, MALE = 1, -1


@dataclass(frozen=True)
class Script:
    """Name data for a writing system.

    ``endings`` maps regexes for gendered surname suffixes to replacement suffixes.
    ``given_endings`` maps each gender to suffixes for synthetic given names.
    """

    name: str
    female: str
    male: str
    vowels: str
    consonants: str
    endings: dict[str, str]
    given_endings: dict[int, str]


SCRIPTS = (
    Script(
        name="Latin",
        female="""alice amanda ana anna barbara camille carmen catherine charlotte chloé claire
            claudia elizabeth emily emma giulia hannah isabel isabelle jane jennifer jessica julia
            karen katharina laura linda lisa lucía margaret maria marie maría mary monika nancy
            nathalie olivia patricia sabine sandra sarah sofia sophie susan ursula""",
        male="""alejandro andreas andrew anthony antoine antonio carlos charles christopher daniel
            david diego françois george giovanni hans jacques james javier john joseph josé juan
            jürgen klaus luis manuel marco matthew michael miguel nicolas pablo paul peter philippe
            pierre richard robert stefan steven thomas william wolfgang""",
        vowels="aeiou",
        consonants="bcdfghjklmnprstvwz",
        endings={
            "ska$": "ska",
            "ski$": "ski",
            "ov[aá]$": "ova",
            "": "son ley ton man ez ier ini",
        },
        given_endings={FEMALE: "ella etta ina", MALE: "aldo bert ius"},
    ),
    Script(
        name="Cyrillic",
        female="анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
        male="александр алексей андрей владимир дмитрий иван михаил николай павел сергей юрий",
        vowels="аеиоу",
        consonants="бвгдзклмнпрстш",
        endings={"[ая]$": "ова ина ская", "": "ов ин ский"},
        given_endings={FEMALE: "иана елла", MALE: "ислав имир"},
    ),
    Script(
        name="Greek",
        female="αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
        male="γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
        vowels="αειο",
        consonants="βγδζκλμνπρτφ",
        endings={"[σς]$": "όπουλος άκης ίδης", "": "οπούλου άκη ίδου"},
        given_endings={FEMALE: "ούλα ίνα", MALE: "ίνος έας"},
    ),
)
GIVEN_NAME_POOLS = [
    names.split() for script in SCRIPTS for names in (script.female, script.male)
]
GIVEN_NAMES = [name for pool in GIVEN_NAME_POOLS for name in pool]
GENDERED_TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora".split(),
    MALE: "Mr Herr Monsieur Sr Señor".split(),
}
TITLES = [*GENDERED_TITLES[FEMALE], *GENDERED_TITLES[MALE], "Dr", "Prof"]
