"""Operators that prepare text and embeddings for training language models.

Nothing else in ``coverlake`` depends on this subpackage. See its README for a description of the operators.
"""

from coverlake.session import register_module_by_value

register_module_by_value(__name__)
