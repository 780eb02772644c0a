"""A small labelled URL table to start a URL filter from.

Both classes use the same kinds of hosts and paths, so that a model learns the
words that tell them apart and not the shape of an address.
"""

#: Names of sites to keep out: gambling, adult content, pills, spam, ad tracking and fraud.
BLOCKED_NAMES = (
    "casino", "casino-royal", "win-jackpot", "online-slots", "poker-room", "free-spins", "best-bets", "sports-betting",
    "betting-tips", "lucky-roulette", "adult-video", "adult-chat", "xxx-clips", "hot-singles", "porn-tube", "sexy-cams",
    "cheap-pills", "pills-online", "viagra-shop", "weight-loss-pills", "spam-mail", "spam-links", "link-farm", "seo-farm",
    "ads-server", "ad-tracker", "click-track", "popup-ads", "free-money", "win-prizes", "fake-watches", "cracked-games",
    "free-iphone", "crypto-double", "payday-loans", "cheap-replica",
)

#: Names of ordinary sites.
ALLOWED_NAMES = (
    "city-library", "garden-club", "weather", "the-times", "football-news", "recipes", "history", "open-science",
    "university", "travel-notes", "mathematics", "healthy-kitchen", "the-herald", "music-lessons", "bird-watching", "museum",
    "train-times", "photo-diary", "wood-workshop", "language-school", "physics-forum", "village-hall", "theatre", "station",
    "motion-design", "translation", "education", "national-park", "nation", "reading-room", "northern-line", "other-stories",
    "the-thing", "earth-watch", "theory", "bread-and-butter",
)

FRAMES = ("https://www.{}.example.com/en/12", "http://{}.example.org/de/345.html", "https://blog.{}.example.net/fr/7/", "https://m.{}.example.com/es/89")


def labelled_urls() -> list[tuple[str, int]]:
    """``(url, blocked)``: every name in every frame."""
    return [(frame.format(n), label) for names, label in ((BLOCKED_NAMES, 1), (ALLOWED_NAMES, 0)) for n in names for frame in FRAMES]
