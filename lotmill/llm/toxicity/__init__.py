"""Score toxicity after deobfuscating leetspeak, spaced-out letters and repeated characters."""

from lotmill.llm.toxicity.detector import (
    Deobfuscator,
    ToxicityDetector,
    ToxicitySettings,
)

__all__ = ["Deobfuscator", "ToxicityDetector", "ToxicitySettings"]
