"""Default rules, used when no custom rule tables are provided."""

from pyspark.sql import DataFrame, SparkSession

from motivemap.sources.schemas import INPUT_TABLES
from motivemap.sources.tables import create_literal_table
from motivemap.taxonomy import DRIVER_TO_CLASS

# Semicolon-separated genres for each driver, spelled exactly as in the app stores.
GENRES = {
    "Escape": """
        Puzzle; Casual; Simulation; Action; Arcade; Role Playing; Sports; Adventure; Strategy;
        Card; Casino; Board; Trivia; Word; Racing; Music; Educational; Role Playing / Simulation;
        visual novel; Dating Sim; Game; Gaming; Mobile Game; Arcade RPG; Arcade & Action;
        Arcade & ACTION; Casual / Racing; Casino / Slots; Cards & Casino; Sports Games;
        Sports Simulation; Sports / Casino; Puzles y juegos de pensar;
        Entertainment; Music & Audio; Photography; Video Players & Editors; Personalization;
        Themes & Wallpaper; Themes; RINGTONES; Multimedia & Video; Media & Video; Video; video;
        Audio; TV/Radio; TV & Movies; Music & Radio; MUSIC_AND_AUDIO; Comics / Manga;
        Comics & Book Readers; Humor; Funny
    """,
    "Connection": """
        Social; Communication; Social Networking; Dating; Dating / Social; DATING; Messaging;
        Chat & Instant Messaging; Lifestyle / Social
    """,
    "Growth": """
        Education; Health & Fitness; health & fitness; Books & Reference; BOOKS_AND_REFERENCE;
        Education / Productivity; EDUCATION; Art & Design; Graphic & Design; Graphic Apps;
        Parenting; Lifestyle / Health & Fitness; Fitness; Health & Nutrition; Health
    """,
    "Achievement": """
        Tools; Finance; finance; Business; Productivity; Shopping; Food & Drink; Food and Drink;
        FOOD_AND_DRINK; Medical; Medicine; Weather; WEATHER; Auto & Vehicles; Maps & Navigation;
        House & Home; Beauty; Events; Travel & Local; Travel and Transportation;
        Travel & Transportation; Transportation; Navigation; Maps And Navigation;
        Voyage & La Navigation; Business & Productivity; Tools / Productivity; System Utilities;
        System Maintenance; Security/Performance; Security; File Management; file management;
        Cloud Storage; App Store & Updater; Connectivity; Internet; Government; Insurance;
        News & Magazines; News; News/Magazines; Personal Finance; Accounting & Finance
    """,
}

# Title keywords for each driver. Earlier lists take precedence.
KEYWORDS = {
    "Connection": """
        dating chat meet friend flirt social love romance companionship boyfriend girlfriend
    """,
    "Escape": """
        wallpaper icon theme widget funny joke prank game toy virtual tarot horoscope astrology
    """,
    "Growth": """
        workout fitness diet sleep meditat yoga habit study learn quran bible prayer
    """,
    "Achievement": """
        smart remote calculator file lock wifi battery scanner cleaner track office work
    """,
}

# Primary motivation, emotional payoff and success metric for each driver.
PROFILES = {
    "Achievement": ("Efficiency", "Relief / Control", "Task Completion"),
    "Connection": ("Belonging", "Validation / Security", "Interaction / Updates"),
    "Escape": ("Stimulation", "Pleasure / Distraction", 'Time spent / "Flow"'),
    "Growth": ("Competence", "Pride / Mastery", "Streak / New Skill"),
}


def genre_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in genre rules with the ``genre_rules`` input schema."""
    rows = [
        (genre.strip(), DRIVER_TO_CLASS[driver], driver)
        for driver, genres in GENRES.items()
        for genre in genres.split(";")
    ]
    return create_literal_table(spark, rows, INPUT_TABLES["genre_rules"])


def keyword_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in keyword rules with the ``keyword_rules`` input schema."""
    ordered_rules = [
        (word, driver) for driver, words in KEYWORDS.items() for word in words.split()
    ]
    rows = [
        (word, rank, DRIVER_TO_CLASS[driver], driver)
        for rank, (word, driver) in enumerate(ordered_rules, start=1)
    ]
    return create_literal_table(spark, rows, INPUT_TABLES["keyword_rules"])


def driver_profiles(spark: SparkSession) -> DataFrame:
    """Return the built-in profiles with the ``driver_profiles`` input schema."""
    rows = [(driver, *details) for driver, details in PROFILES.items()]
    return create_literal_table(spark, rows, INPUT_TABLES["driver_profiles"])


BUILTIN_TABLES = {
    "genre_rules": genre_rules,
    "keyword_rules": keyword_rules,
    "driver_profiles": driver_profiles,
}
