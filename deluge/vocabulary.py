"""Default lexicons and gazetteer.

These lists decide classification and location results, so they are data, not
code. Order matters: evidence arrays list hits in lexicon order and the
gazetteer resolves ties by list position. Every operator that uses them takes
them as a parameter, so callers can pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Flood keywords searched for in post text (case-folded substring match).
KEYWORDS: tuple[str, ...] = (
    "flood", "flooding", "flash flood", "flooded", "flood alert", "flood warning",
    "flood rescue", "flood evacuation", "inundation", "inundated", "river overflow",
    "overflowing river", "dam overflow", "levee breach", "monsoon flood", "storm surge",
    "urban flooding", "inondation", "inondations", "alerte inondation", "crue",
    "crue soudaine", "debordement", "débordement", "pluies torrentielles",
    "فيضانات", "فيضان", "سيول", "سيل", "امطار غزيرة", "أمطار غزيرة",
)

# Terms that on their own show a real flood event.
STRONG_TERMS: tuple[str, ...] = (
    "flash flood", "flood alert", "flood warning", "flood rescue", "flood evacuation",
    "inundation", "river overflow", "overflowing river", "dam overflow", "levee breach",
    "monsoon flood", "storm surge", "urban flooding", "inondation", "inondations",
    "alerte inondation", "crue", "crue soudaine", "débordement", "debordement",
    "فيضانات", "فيضان", "سيول", "سيل",
)

# Disaster-context terms (matched as substrings, so "evacuat" covers its forms).
CONTEXT_TERMS: tuple[str, ...] = (
    "evacuat", "rescue", "shelter", "emergency", "warning", "alert", "road", "street",
    "bridge", "highway", "downtown", "neighborhood", "village", "city", "river", "dam",
    "levee", "drainage", "water level", "rain", "heavy rain", "storm", "monsoon",
    "landslide", "power outage", "damage", "closed", "stranded", "inondation", "secours",
    "urgence", "route", "pont", "rivière", "pluie", "orage", "crue",
    "إخلاء", "إنقاذ", "طوارئ", "طريق", "جسر", "وادي", "أمطار", "امطار", "أضرار",
)

# Figurative uses of flood words that disqualify a post.
EXCLUDED_PHRASES: tuple[str, ...] = (
    "flood of emails", "flood my inbox", "flood the market", "flooded with messages",
    "flood of messages", "flood of notifications", "flood of requests", "flood the comments",
    "flood this post", "flood my mentions", "flooded with work", "flooded with calls",
    "flood of tears", "flood of memories", "flood of information", "flood of data",
    "flood the timeline", "flooded timeline", "newsfeed is inundated", "feed is inundated",
    "inundated with stories", "inundated with posts", "inundated with reposts",
    "inundated with triplicates", "avoir crue", "j'ai crue", "j’ai crue", "market flood",
    "flood sale", "flood insurance ad", "flood the zone", "flood the portal",
    "flood the streets", "flooding the streets", "flooded the streets", "flood the system",
    "flood the airwaves", "flood the polls", "flood the courts", "flood the senate",
    "flood the white house", "flood the capitol", "flood congress", "flood the hill",
)

# Words whose presence raises a stored post's relevance score.
DISASTER_WORDS: tuple[str, ...] = (
    "evacuat", "rescue", "river", "rain", "storm", "road", "bridge", "emergency",
    "damage", "inondation", "crue", "سيول", "فيضان",
)

# Hashtags that count as disaster context on their own.
HASHTAGS: tuple[str, ...] = ("#flood", "#flooding")

# Metaphor patterns (Java regex, case-insensitive), each reported under its marker.
_FLOOD_VERB = r"\bflood(?:ing|ed)?"
METAPHOR_PATTERNS: tuple[tuple[str, str], ...] = (
    (
        "political_metaphor:flood_the_<institution>",
        _FLOOD_VERB + r"\s+(?:the\s+|up\s+the\s+)?(?:zone|portal|inbox|congress|senate|"
        r"white\s+house|polls?|courts?|streets?|airwaves|system|government|hill|capitol|"
        r"comments?|timeline|mentions?|feed|chat|chats|dms?|replies?)\b",
    ),
    (
        "metaphor:inundated_with_content",
        r"\binundated\s+(?:with|in|by)\s+(?:stories|posts?|reposts?|messages?|emails?|"
        r"notifications?|requests?|information|data|news|updates?|content|work|calls?|"
        r"triplicates?|olds|visitors?|tourists?|fans|customers?|crowds?)\b",
    ),
    (
        "metaphor:crowd_flooding_streets",
        r"(?:fans?|crowds?|tourists?|visitors?).{0,80}" + _FLOOD_VERB
        + r"\s+(?:downtown\s+)?streets?\b|" + _FLOOD_VERB
        + r"\s+(?:downtown\s+)?streets?\s+ahead\s+of\b",
    ),
)

# Countries in priority order, each with the aliases that also name it.
# A dot after a letter in an alias is optional in text ("U.S." matches "US").
COUNTRIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("United States", ("United States of America", "U.S.A.", "U.S.")),
    ("United Kingdom", ("U.K.", "Britain", "Great Britain", "England", "Scotland", "Wales",
                        "Northern Ireland")),
    ("Ireland", ()), ("Canada", ()), ("Australia", ()), ("New Zealand", ()),
    ("France", ()), ("Germany", ()), ("Spain", ()), ("Italy", ()), ("Portugal", ()),
    ("Netherlands", ("Holland",)), ("Belgium", ()), ("Switzerland", ()), ("Austria", ()),
    ("Greece", ()), ("Sweden", ()), ("Norway", ()), ("Denmark", ()), ("Finland", ()),
    ("Iceland", ()), ("Poland", ()), ("Czech Republic", ("Czechia",)), ("Slovakia", ()),
    ("Hungary", ()), ("Romania", ()), ("Bulgaria", ()), ("Croatia", ()), ("Serbia", ()),
    ("Bosnia and Herzegovina", ("Bosnia",)), ("Albania", ()), ("Slovenia", ()),
    ("North Macedonia", ("Macedonia",)), ("Ukraine", ()), ("Belarus", ()), ("Russia", ()),
    ("Turkey", ("Türkiye", "Turkiye")), ("Saudi Arabia", ()),
    ("United Arab Emirates", ("UAE",)), ("Qatar", ()), ("Oman", ()), ("Yemen", ()),
    ("Iran", ()), ("Iraq", ()), ("Syria", ()), ("Lebanon", ()), ("Jordan", ()),
    ("Israel", ()), ("Palestine", ()), ("Egypt", ()), ("Libya", ()), ("Tunisia", ()),
    ("Algeria", ()), ("Morocco", ()), ("Sudan", ()), ("South Sudan", ()), ("Ethiopia", ()),
    ("Somalia", ()), ("Kenya", ()), ("Uganda", ()), ("Tanzania", ()), ("Rwanda", ()),
    ("Burundi", ()), ("Nigeria", ()), ("Ghana", ()), ("Senegal", ()), ("Mali", ()),
    ("Niger", ()), ("Chad", ()), ("Cameroon", ()),
    ("Democratic Republic of the Congo", ("DRC", "Democratic Republic of Congo", "DR Congo")),
    ("Mozambique", ()), ("Madagascar", ()), ("Zambia", ()), ("Zimbabwe", ()), ("Malawi", ()),
    ("Angola", ()), ("South Africa", ()), ("Pakistan", ()), ("Afghanistan", ()),
    ("India", ()), ("Nepal", ()), ("Bhutan", ()), ("Bangladesh", ()), ("Sri Lanka", ()),
    ("Maldives", ()), ("China", ()), ("Japan", ()), ("South Korea", ()), ("North Korea", ()),
    ("Mongolia", ()), ("Vietnam", ("Viet Nam",)), ("Cambodia", ()), ("Laos", ()),
    ("Thailand", ()), ("Myanmar", ("Burma",)), ("Malaysia", ()), ("Singapore", ()),
    ("Indonesia", ()), ("Philippines", ()), ("Mexico", ()), ("Guatemala", ()),
    ("Honduras", ()), ("Nicaragua", ()), ("Costa Rica", ()), ("Panama", ()), ("Cuba", ()),
    ("Haiti", ()), ("Dominican Republic", ()), ("Brazil", ()), ("Argentina", ()),
    ("Chile", ()), ("Peru", ()), ("Colombia", ()), ("Venezuela", ()), ("Ecuador", ()),
    ("Bolivia", ()), ("Paraguay", ()), ("Uruguay", ()),
)

# Nationality adjectives (case-sensitive) and the country each one names.
ADJECTIVES: tuple[tuple[str, str], ...] = (
    ("American", "United States"), ("British", "United Kingdom"), ("French", "France"),
    ("German", "Germany"), ("Spanish", "Spain"), ("Italian", "Italy"),
    ("Portuguese", "Portugal"), ("Dutch", "Netherlands"), ("Belgian", "Belgium"),
    ("Swiss", "Switzerland"), ("Austrian", "Austria"), ("Greek", "Greece"),
    ("Polish", "Poland"), ("Czech", "Czech Republic"), ("Hungarian", "Hungary"),
    ("Romanian", "Romania"), ("Bulgarian", "Bulgaria"), ("Croatian", "Croatia"),
    ("Serbian", "Serbia"), ("Albanian", "Albania"), ("Ukrainian", "Ukraine"),
    ("Russian", "Russia"), ("Turkish", "Turkey"), ("Egyptian", "Egypt"),
    ("Libyan", "Libya"), ("Tunisian", "Tunisia"), ("Algerian", "Algeria"),
    ("Moroccan", "Morocco"), ("Sudanese", "Sudan"), ("Ethiopian", "Ethiopia"),
    ("Kenyan", "Kenya"), ("Ugandan", "Uganda"), ("Tanzanian", "Tanzania"),
    ("Nigerian", "Nigeria"), ("Ghanaian", "Ghana"), ("Senegalese", "Senegal"),
    ("Cameroonian", "Cameroon"), ("Mozambican", "Mozambique"), ("Malagasy", "Madagascar"),
    ("Zambian", "Zambia"), ("Zimbabwean", "Zimbabwe"), ("Angolan", "Angola"),
    ("Pakistani", "Pakistan"), ("Afghan", "Afghanistan"), ("Indian", "India"),
    ("Nepali", "Nepal"), ("Bangladeshi", "Bangladesh"), ("Sri Lankan", "Sri Lanka"),
    ("Chinese", "China"), ("Japanese", "Japan"), ("Korean", "South Korea"),
    ("Mongolian", "Mongolia"), ("Vietnamese", "Vietnam"), ("Cambodian", "Cambodia"),
    ("Thai", "Thailand"), ("Burmese", "Myanmar"), ("Malaysian", "Malaysia"),
    ("Singaporean", "Singapore"), ("Indonesian", "Indonesia"), ("Filipino", "Philippines"),
    ("Mexican", "Mexico"), ("Brazilian", "Brazil"), ("Argentine", "Argentina"),
    ("Argentinian", "Argentina"), ("Chilean", "Chile"), ("Peruvian", "Peru"),
    ("Colombian", "Colombia"), ("Venezuelan", "Venezuela"), ("Cuban", "Cuba"),
    ("Haitian", "Haiti"), ("Canadian", "Canada"), ("Australian", "Australia"),
    ("Iranian", "Iran"), ("Iraqi", "Iraq"), ("Syrian", "Syria"), ("Lebanese", "Lebanon"),
    ("Jordanian", "Jordan"), ("Israeli", "Israel"), ("Palestinian", "Palestine"),
    ("Yemeni", "Yemen"), ("Saudi", "Saudi Arabia"),
)

# US states and the District of Columbia with their postal codes, in list order.
US_STATES: tuple[tuple[str, str], ...] = (
    ("AL", "Alabama"), ("AK", "Alaska"), ("AZ", "Arizona"), ("AR", "Arkansas"),
    ("CA", "California"), ("CO", "Colorado"), ("CT", "Connecticut"), ("DE", "Delaware"),
    ("FL", "Florida"), ("GA", "Georgia"), ("HI", "Hawaii"), ("ID", "Idaho"),
    ("IL", "Illinois"), ("IN", "Indiana"), ("IA", "Iowa"), ("KS", "Kansas"),
    ("KY", "Kentucky"), ("LA", "Louisiana"), ("ME", "Maine"), ("MD", "Maryland"),
    ("MA", "Massachusetts"), ("MI", "Michigan"), ("MN", "Minnesota"), ("MS", "Mississippi"),
    ("MO", "Missouri"), ("MT", "Montana"), ("NE", "Nebraska"), ("NV", "Nevada"),
    ("NH", "New Hampshire"), ("NJ", "New Jersey"), ("NM", "New Mexico"), ("NY", "New York"),
    ("NC", "North Carolina"), ("ND", "North Dakota"), ("OH", "Ohio"), ("OK", "Oklahoma"),
    ("OR", "Oregon"), ("PA", "Pennsylvania"), ("RI", "Rhode Island"),
    ("SC", "South Carolina"), ("SD", "South Dakota"), ("TN", "Tennessee"), ("TX", "Texas"),
    ("UT", "Utah"), ("VT", "Vermont"), ("VA", "Virginia"), ("WA", "Washington"),
    ("WV", "West Virginia"), ("WI", "Wisconsin"), ("WY", "Wyoming"),
    ("DC", "District of Columbia"),
)

# US time-zone codes (case-sensitive) and the region label each one gives.
US_TIME_ZONES: tuple[tuple[str, str], ...] = (
    ("AKDT", "Alaska"), ("AKST", "Alaska"), ("HST", "Hawaii"), ("HDT", "Hawaii"),
    ("EDT", "Eastern US"), ("EST", "Eastern US"), ("CDT", "Central US"),
    ("CST", "Central US"), ("MDT", "Mountain US"), ("MST", "Mountain US"),
    ("PDT", "Pacific US"), ("PST", "Pacific US"),
)


@dataclass(frozen=True)
class Lexicon:
    """Term lists used by the post classifier and the relevance score."""

    keywords: tuple[str, ...] = KEYWORDS
    strong_terms: tuple[str, ...] = STRONG_TERMS
    context_terms: tuple[str, ...] = CONTEXT_TERMS
    excluded_phrases: tuple[str, ...] = EXCLUDED_PHRASES
    metaphor_patterns: tuple[tuple[str, str], ...] = METAPHOR_PATTERNS
    disaster_words: tuple[str, ...] = DISASTER_WORDS
    hashtags: tuple[str, ...] = HASHTAGS


@dataclass(frozen=True)
class Gazetteer:
    """Place lists used to infer a country and place name from text."""

    countries: tuple[tuple[str, tuple[str, ...]], ...] = COUNTRIES
    adjectives: tuple[tuple[str, str], ...] = ADJECTIVES
    states: tuple[tuple[str, str], ...] = US_STATES
    time_zones: tuple[tuple[str, str], ...] = US_TIME_ZONES
    home_country: str = "United States"


DEFAULT_LEXICON = Lexicon()
DEFAULT_GAZETTEER = Gazetteer()
