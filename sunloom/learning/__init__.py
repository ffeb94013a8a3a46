"""Models that predict national solar output from global, direct and diffuse irradiance."""
