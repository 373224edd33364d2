"""The site profile: the literals and element selectors of the directory site.

Every value the extraction depends on lives here, so that the table jobs stay
generic.  The values describe the captured site: its URL scheme, its fixed
label widths, its marker texts and the classes of its page elements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pagesift.functions.html import Select

# URL scheme of the directory: a search is this prefix, the speciality, the
# connector (a space and the letter bet, "in") and the locality, unencoded.
SEARCH_URL_PREFIX = "https://directory.example/heb/doctors?SearchText="
SEARCH_CONNECTOR = " ב"
# A provider page URL is this origin plus the card link's href.
SITE_ORIGIN = "https://directory.example"
# The token in page one's link that is rewritten to reach later result pages.
PAGE_TOKEN = "PageNumber=1"
PAGE_TOKEN_PREFIX = "PageNumber="

# First h1 of a search that found no providers ("no doctors were found").
NO_RESULTS_HEADER = "לא נמצאו רופאים"
# Label that marks the address section of a card ("address").
ADDRESS_LABEL = "כתובת"
# Avatar image of female providers, query string included.
FEMALE_AVATAR_SRC = "/media/avatar-f.svg?v=7c1e"
# Gender codes of the output and of the name-score lookups.
GENDER_MALE, GENDER_UNKNOWN, GENDER_FEMALE = 0, 1, 2

# Fixed-width labels around values: (leading, trailing) characters to drop.
H1_TOTAL_CUT = (5, 20)
ACTIVE_TAB_CUT = (0, 11)
PAGE_TEXT_CUT = (7, 7)
LICENCE_LABEL_CHARS = 11
FEE_LABEL_CHARS = 12
APPOINTMENT_DOW_CHARS = 7
APPOINTMENT_DATE_SKIP = 8
DAY_LABEL_TRAILING_CHARS = 2

# Multiplier of the masked provider id (licence number times this value).
# The masked id is reversible; it is a stable key, not an anonymous one.
ID_MULTIPLIER = 4289

# Timetable day letters (alef..vav, shin) and the weekdays they stand for.
DAY_NAMES = {
    "א": "Sunday",
    "ב": "Monday",
    "ג": "Tuesday",
    "ד": "Wednesday",
    "ה": "Thursday",
    "ו": "Friday",
    "ש": "Saturday",
}
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# A timetable day cell left blank continues the day above; at the top, Sunday.
FIRST_DAY_LABEL = "א"
# Timetable cell value meaning "no value", and the comment meaning "none".
EMPTY_TIME_CELL = "----"
BLANK_COMMENT = " "

# Yes and no, as the wide snapshot writes the own-clinic flag.
YES_LABEL = "כן"
NO_LABEL = "לא"
# Missing value in the wide snapshot.
MISSING = "."

# Slot widths of the wide snapshot.
MAIN_SPECIALITY_SLOTS = 3
SUB_SPECIALITY_SLOTS = 4
LANGUAGE_SLOTS = 8
EDUCATION_SLOTS = 4
SCHEDULE_SLOTS = 3


# Elements read from a search or later result page.
RESULT_PAGE = (
    Select("h1", tag="h1", first=True),
    Select("tooltip", tag="div", classes=("tooltip-inner",), first=True),
    Select("active_tab", tag="li", class_exact="t_B_11 fund fundActive", first=True),
    Select("page_text", tag="span", classes=("pageText",), first=True),
    Select("link", tag="link", attr="href", first=True, text=False, attrs=("href",)),
    Select(
        "cards",
        classes=("docResualtWrap",),
        text=False,
        children=(
            Select("anchor", tag="a", first=True, text=False, attrs=("href",)),
            Select("heading", tag="a", classes=("docPropTitle",), first=True),
            Select("avatar", tag="img", first=True, text=False, attrs=("src",)),
            Select("appointment", class_exact="t_G_1 closestAppointMentText", first=True),
            Select(
                "sections",
                tag="div",
                classes=("sectionDoc",),
                children=(
                    Select("items", tag="li"),
                    Select("address", tag="div", classes=("t_G_1",), first=True),
                ),
            ),
        ),
    ),
)

# Elements read from a provider detail page (education dialog open).
DETAIL_PAGE = (
    Select("licence", classes=("t_G_11_BF",), first=True),
    Select(
        "dialog",
        attr="role",
        attr_value="dialog",
        first=True,
        text=False,
        children=(Select("cells", classes=("secondDiv",)),),
    ),
    Select("languages", tag="li", classes=("languages",)),
    Select("fee", tag="div", classes=("ConsultCosts",), first=True),
    Select("branch_icon", tag="img", classes=("branchIcon",), exists=True),
    Select(
        "timetable",
        classes=("ActivityTimeRow",),
        text=False,
        children=(Select("cells", classes=("ActivityTimeCol",)),),
    ),
)

# Elements that extraction relies on, by the page kinds that should have them.
MARKUP_ELEMENTS = {
    **{
        Select(name, classes=(name,), exists=True): ("search", "results")
        for name in ("tooltip-inner", "pageText", "docResualtWrap", "docPropTitle", "sectionDoc", "closestAppointMentText")
    },
    Select("fundActive", classes=("fundActive",), exists=True): ("search",),
    Select("h1", tag="h1", exists=True): ("search",),
    Select("link", tag="link", attr="href", exists=True): ("search",),
    **{
        Select(name, classes=(name,), exists=True): ("detail",)
        for name in ("t_G_11_BF", "secondDiv", "languages", "ConsultCosts", "branchIcon", "ActivityTimeRow", "ActivityTimeCol")
    },
    Select("dialog", attr="role", attr_value="dialog", exists=True): ("detail",),
}

# The selectors of the generic element listing, with the attributes it reports.
GENERIC_SELECTORS = ("h1", "a.docPropTitle", "li.languages", "div.ConsultCosts", "img.branchIcon", "link[href]")
GENERIC_ATTRS = ("href", "src", "class")


@dataclass(frozen=True)
class Profile:
    """Bundle of the values above, so that callers can swap a site."""

    search_url_prefix: str = SEARCH_URL_PREFIX
    search_connector: str = SEARCH_CONNECTOR
    site_origin: str = SITE_ORIGIN
    no_results_header: str = NO_RESULTS_HEADER
    address_label: str = ADDRESS_LABEL
    female_avatar_src: str = FEMALE_AVATAR_SRC
    id_multiplier: int = ID_MULTIPLIER
    result_page: tuple = RESULT_PAGE
    detail_page: tuple = DETAIL_PAGE


DEFAULT = Profile()
