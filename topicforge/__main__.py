from topicforge.plans.cli import main

main()
