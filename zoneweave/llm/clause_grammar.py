"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers.

The input is a sequence of word tags. The insult and threat transducers flag *matches*; the negation
and reported speech transducers downweight matches in their scope; and the target transducer
downweights a matched clause that ends without mentioning a person. "You are an idiot" therefore
scores higher than "what an idiot", and both score higher than "you are not an idiot" and "he called
her an idiot".
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from zoneweave.llm.transducers import Arc, Transducer

# Word tags are bit flags, since a word can have several. An ordinary word has none.
INSULT, VIOLENCE, INTENT, PERSON, NEGATION, REPORTING = (1 << n for n in range(6))
QUOTE, PAUSE, STOP = (1 << n for n in range(6, 9))
# Output flags set by the transducers.
MATCH, THREAT, NEGATED, REPORTED, UNAIMED = (1 << n for n in range(9, 14))

# Default clause score multiplier for each flag, used until weights are fitted on labelled data.
PRIOR_WEIGHTS = {THREAT: 0.95, NEGATED: 0.15, REPORTED: 0.35, UNAIMED: 0.75}

# English words and punctuation for each grammatical tag.
GRAMMAR_WORDS = {
    VIOLENCE: "attack beat burn choke destroy drown hit hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll shall wanna want we'll will",
    PERSON: "he he's her him she she's them they they're u you you're your yourself yourselves",
    NEGATION: (
        "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody nor not "
        "wasn't weren't won't wouldn't"
    ),
    REPORTING: (
        "alleged called calling calls claimed claims quoted reported said says shouted told "
        "tweeted wrote yelled"
    ),
    QUOTE: '" “ ” « »',
    PAUSE: ", ; : ( ) — although because but",
    STOP: ". ! ? …",
}

# Number of tokens in scope after a negation or a statement of intent.
_MAX_TOKEN_DISTANCE = 3
_CLAUSE_END = PAUSE | STOP


def insults() -> Transducer:
    """Build a transducer that matches insults. Each word's weight comes from the lexicon."""
    return Transducer(
        None, lambda _, tags: Arc(None, tags | MATCH if tags & INSULT else tags)
    )


def build_threat_transducer(weight: float) -> Transducer:
    """Match a violent verb in the scope of an intent word and immediately followed by a person."""
    awaiting_person = -1

    def transition(state: int, tags: int) -> Arc:
        if state == awaiting_person and tags & PERSON:
            return Arc(0, tags | MATCH | THREAT, weight)
        if state > 0 and tags & VIOLENCE:
            return Arc(awaiting_person, tags)
        return Arc(_update_remaining_scope(state, tags, INTENT), tags)

    return Transducer(0, transition)


def build_negation_transducer(weight: float) -> Transducer:
    """Downweight matches in the scope of a negation, including consecutive matches."""

    def transition(remaining_scope: int, tags: int) -> Arc:
        if remaining_scope and tags & MATCH:
            return Arc(remaining_scope, tags | NEGATED, weight)
        if remaining_scope and tags & (INTENT | VIOLENCE):
            return Arc(remaining_scope, tags)
        return Arc(_update_remaining_scope(remaining_scope, tags, NEGATION), tags)

    return Transducer(0, transition)


def build_reported_speech_transducer(weight: float) -> Transducer:
    """Downweight matches inside quotation marks or after a reporting verb in the same clause."""

    def transition(state: int, tags: int) -> Arc:
        if state and tags & MATCH:
            return Arc(state, tags | REPORTED, weight)
        if tags & STOP:
            return Arc(0, tags)
        if tags & PAUSE:
            return Arc(state & QUOTE, tags)
        return Arc((state ^ (tags & QUOTE)) | (tags & REPORTING), tags)

    return Transducer(0, transition)


def targets(weight: float) -> Transducer:
    """Downweight a clause that contains a match but ends without mentioning a person."""

    def transition(seen: int, tags: int) -> Arc:
        if not tags & _CLAUSE_END:
            return Arc(seen | (tags & (MATCH | PERSON)), tags)
        return Arc(0, tags | UNAIMED, weight) if seen == MATCH else Arc(0, tags)

    return Transducer(0, transition)


def _update_remaining_scope(remaining_scope: int, tags: int, trigger_tag: int) -> int:
    if tags & _CLAUSE_END:
        return 0
    return _MAX_TOKEN_DISTANCE if tags & trigger_tag else max(remaining_scope - 1, 0)


class ClauseGrammar:
    """The five transducers composed into one transition table over the tags in ``alphabet``."""

    def __init__(self, weights: Mapping[int, float], alphabet: Iterable[int]):
        cascade = (
            insults(),
            build_threat_transducer(weights[THREAT]),
            build_negation_transducer(weights[NEGATED]),
            build_reported_speech_transducer(weights[REPORTED]),
            targets(weights[UNAIMED]),
        )
        self._arcs = reduce(Transducer.then, cascade).tabulate(alphabet)

    def clauses(
        self, tags: list[int], severities: list[float]
    ) -> Iterator[tuple[int, float, int]]:
        """Yield each matched clause's end position, score and flags, based on its best match."""
        state, best_score, flags = 0, 0.0, 0
        for position, symbol in enumerate(tags):
            state, output, weight = self._arcs[state][symbol]
            if output & MATCH:
                score = weight if output & THREAT else weight * severities[position]
                best_score, flags = max((best_score, flags), (score, output))
            elif best_score and output & _CLAUSE_END:
                yield position, best_score * weight, (flags | output) & sum(
                    PRIOR_WEIGHTS
                )
                best_score, flags = 0.0, 0
