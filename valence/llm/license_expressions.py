"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``.

``WITH`` binds tighter than ``AND``, and ``AND`` tighter than ``OR``. An expression is turned into
postfix order by Dijkstra's shunting yard and evaluated on a stack, so nesting may be of any depth.
"""

import re
from collections.abc import Callable, Iterable, Iterator

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?)")


class MalformedExpression(ValueError):
    """Raised for unbalanced parentheses or a missing or invalid operand."""


def is_identifier(token: str) -> bool:
    """Return whether a token is a licence or exception identifier."""
    return token not in PRECEDENCE and token not in ("(", ")")


def read_tokens(text: bytes, start: int, stop: int) -> Iterator[str]:
    """Yield the lowercased tokens of the expression that begins at ``start``.

    Stops at ``stop``, the end of the line, unsupported punctuation, or free text after an operand.
    """
    after_operand = False
    while match := _TOKEN.match(text, start, stop):
        token = match[1].decode().lower()
        start = match.end()
        if after_operand and (token == "(" or is_identifier(token)):
            return
        after_operand = token == ")" or is_identifier(token)
        yield token


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix notation, removing parentheses."""
    output, operators, after_operand = [], [], False
    for token in tokens:
        if after_operand != (token == ")" or token in PRECEDENCE):
            raise MalformedExpression(f"'{token}' cannot stand here")
        after_operand = token == ")" or is_identifier(token)
        if is_identifier(token):
            output.append(token)
            continue
        if token != "(":
            while operators and PRECEDENCE.get(operators[-1], -1) >= PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
        if token != ")":
            operators.append(token)
        elif operators:
            operators.pop()
        else:
            raise MalformedExpression("A parenthesis is closed but was never opened")
    if not after_operand or "(" in operators:
        raise MalformedExpression("The expression breaks off")
    return output + operators[::-1]


def evaluate(
    postfix: Iterable[str],
    license_score: Callable[[str], float],
    exception_cap: Callable[[str], float],
) -> float:
    """Compute the restrictiveness of a postfix expression from each licence's ``license_score``.

    ``or`` takes the minimum, since the licensee may choose either side, and ``and`` takes the
    maximum, since both apply. ``with`` caps its left operand at the exception's ``exception_cap``.
    """
    stack: list[tuple[float, str | None]] = []
    for token in postfix:
        if is_identifier(token):
            stack.append((license_score(token), token))
            continue
        (right, name), (left, _) = stack.pop(), stack.pop()
        if token == "with":
            if name is None:
                raise MalformedExpression(
                    "'with' must be followed by the name of an exception"
                )
            right = exception_cap(name)
        stack.append((max(left, right) if token == "and" else min(left, right), None))
    return stack[0][0]
