SELECT * FROM stored_indicators
PIVOT (
    avg(value_pct) FOR indicator_code IN (
        'employer_plan_hiring', 'talent_expect_raise', 'talent_savings_buffer', 'talent_tools_save_time',
        'employer_tools_save_time', 'talent_paid_training', 'employer_paid_training', 'talent_long_commute',
        'talent_clear_goals', 'talent_weekly_feedback', 'employer_weekly_feedback', 'talent_has_mentor',
        'talent_wants_mentor', 'talent_meeting_overload', 'talent_speak_up', 'talent_cafe_work',
        'talent_shared_desk', 'employer_shared_desk', 'talent_fair_rota', 'employer_fair_rota',
        'talent_bonus_draws', 'talent_leave_draws', 'talent_package_keeps', 'talent_team_keeps',
        'talent_four_day_week', 'employer_four_day_week', 'talent_would_relocate', 'talent_did_relocate',
        'talent_own_business', 'employer_rehire_leavers')
    GROUP BY source_id, country_code
)
WHERE concat(*COLUMNS(* EXCLUDE (source_id, country_code))) != ''
