"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """Raised when a table, column, file or setting is missing or invalid. The message identifies which one."""


class ConvergenceError(ArithmeticError):
    """Raised when model fitting fails to converge."""
