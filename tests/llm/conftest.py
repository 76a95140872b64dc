from hypothesis import HealthCheck, settings

# The property tests check correctness only, so disable timing checks that would be flaky on a busy machine.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
